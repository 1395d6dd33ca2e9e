"""Survey files land whatever the order of their columns, and lines that do not fit are reported."""

import pytest
from registrar.jobs import study
from registrar.sources.study import STUDY_COLUMNS

# Made-up survey lines, some of them broken on purpose.
FILES = {
    "usual.csv": 'Student_ID,Gender,Institution,Level,Course,CGPA,WAEC_Grades,UTME_Score\n1,F,"A, B",100,"the ""best""",3.5,,250\n1,F,"A, B",100,"the ""best""",3.5,,250\nonly,three,cells\n2, M ,"two\nlines",NaN,é\\,"",B2,x\n',
    "year 1 [new]+%.csv": "﻿ utme score ,CGPA,waec_grade,STUDENT ID,remark,cgpa\r\n200,4.0,A1,3,new,1.0\r\n\r\n1,2,3,4,5,6,7\r\n",
    "header only.csv": "Student_ID,Gender\n",
    "empty.csv": "",
}


@pytest.fixture
def folder(tmp_path):
    for name, text in FILES.items():
        (tmp_path / name).write_bytes(text.encode())
    return str(tmp_path)


def test_lines_land_by_column_name(spark, folder):
    first = ("1", "F", "A, B", "100", 'the "best"', "3.5", None, "250")
    landed = study.land_study_files(spark, folder)
    assert landed["performance"].columns == STUDY_COLUMNS
    found = sorted((tuple(r) for r in landed["performance"].collect()), key=str)
    assert found == [first, first, ("2", " M ", "two\nlines", "NaN", "é\\", None, "B2", "x"), ("3", None, None, None, None, "4.0", "A1", "200")]


def test_unreadable_lines_are_reported_once(spark, folder):
    for _ in range(2):
        lines = study.land_study_files(spark, folder)["unreadable_lines"].collect()
        assert sorted((r["line"].strip(), r["source_file"].rsplit("/", 1)[1][:4]) for r in lines) == [("1,2,3,4,5,6,7", "year"), ("only,three,cells", "usua")]


def test_a_folder_without_lines_lands_empty(spark, tmp_path):
    (tmp_path / "empty.csv").write_text("")
    assert study.land_study_files(spark, str(tmp_path))["performance"].count() == 0
