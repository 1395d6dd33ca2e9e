"""Exam slots for the courses of a session, so that no student has two exams at once.

Students are many and courses few. Students with the same courses are counted
together before any pair of courses is made, and what remains grows with the
catalogue only.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registrar.sources.scratch import written_once

#: Courses of a semester that one task gives slots to; more are dealt with in turn.
COURSES_AT_ONCE = 5_000


def course_sets(registrations: DataFrame, session: int) -> DataFrame:
    """Each set of courses that students of a semester take together, and how many take just these.

    Rows without a student, course or semester are left out.
    """
    taken = registrations.where(F.col("session_id_fk") == session).select("semester_id_fk", "student_id_fk", "course_id_fk").na.drop()
    each = taken.groupBy("semester_id_fk", "student_id_fk").agg(F.array_sort(F.collect_set("course_id_fk")).alias("courses"))
    return each.groupBy("semester_id_fk", "courses").agg(F.count("*").alias("students"))


def course_clashes(sets: DataFrame) -> DataFrame:
    """Pairs of courses with students in common, the lower id first, and the number of these students."""
    first = sets.select("semester_id_fk", "students", "courses", F.posexplode("courses").alias("_at", "course_id_fk"))
    others = F.explode(F.slice("courses", F.col("_at") + 2, F.size("courses"))).alias("other_course_id_fk")
    pairs = first.select("semester_id_fk", "course_id_fk", "students", others)
    return pairs.groupBy("semester_id_fk", "course_id_fk", "other_course_id_fk").agg(F.sum("students").alias("shared_students"))


def _first_free_slots(courses: pd.DataFrame) -> pd.DataFrame:
    """The lowest slot that no clashing course has, for one course after another, those with most clashes first."""
    slots: dict[int, int] = {}
    ordered = courses.sort_values(["clashes", "course_id_fk"], ascending=[False, True])
    for course, others, taken in zip(ordered["course_id_fk"], ordered["others"], ordered["taken"]):
        busy = {slots.get(other) for other in others} | set(taken)
        slots[course] = next(slot for slot in count(1) if slot not in busy)
    return ordered.assign(slot=ordered["course_id_fk"].map(slots))[["semester_id_fk", "course_id_fk", "students", "clashes", "slot"]]


def _slots_in_turn(courses: DataFrame, links: DataFrame, turns: int) -> Iterator[DataFrame]:
    """Slots of one share of the courses after another, each share seeing the slots of those before it."""
    turn = F.pmod(F.xxhash64("course_id_fk"), F.lit(turns))
    given = None
    for now in range(turns):
        mine = links.where(turn == now)
        among = mine.where(F.pmod(F.xxhash64("other"), F.lit(turns)) == now).groupBy("semester_id_fk", "course_id_fk").agg(F.collect_list("other").alias("others"))
        rows = courses.where(turn == now).join(among, ["semester_id_fk", "course_id_fk"], "left")
        if given is None:
            rows = rows.withColumn("taken", F.lit(None).cast("array<int>"))
        else:
            before = given.select("semester_id_fk", F.col("course_id_fk").alias("other"), "slot")
            taken = mine.join(before, ["semester_id_fk", "other"]).groupBy("semester_id_fk", "course_id_fk").agg(F.collect_set("slot").alias("taken"))
            rows = rows.join(taken, ["semester_id_fk", "course_id_fk"], "left")
        rows = rows.withColumns({"others": F.coalesce("others", F.array().cast("array<bigint>")), "taken": F.coalesce("taken", F.array().cast("array<int>"))})
        share = written_once(rows.groupBy("semester_id_fk").applyInPandas(_first_free_slots, "semester_id_fk int, course_id_fk long, students long, clashes long, slot int"), "slots")
        given = share if given is None else given.unionByName(share)
        yield share


def exam_slots(sets: DataFrame, clashes: DataFrame, at_once: int = COURSES_AT_ONCE) -> DataFrame:
    """Students, clashing courses and exam slot of each course and semester.

    Clashing courses never share a slot, and no exam could move to an earlier
    one. ``sets`` and ``clashes`` are written tables, read several times.
    """
    taken = sets.select("semester_id_fk", "students", F.explode("courses").alias("course_id_fk")).groupBy("semester_id_fk", "course_id_fk").agg(F.sum("students").alias("students"))
    ends = F.inline(F.array(F.struct(F.col("course_id_fk").alias("course_id_fk"), F.col("other_course_id_fk").alias("other")), F.struct(F.col("other_course_id_fk").alias("course_id_fk"), F.col("course_id_fk").alias("other"))))
    links = clashes.select("semester_id_fk", ends)
    degrees = links.groupBy("semester_id_fk", "course_id_fk").agg(F.count("*").alias("clashes"))
    courses = taken.join(degrees, ["semester_id_fk", "course_id_fk"], "left").na.fill(0, ["clashes"])
    courses = written_once(courses.withColumn("semester_id_fk", F.col("semester_id_fk").cast("int")), "courses")
    most = courses.groupBy("semester_id_fk").count().agg(F.max("count")).first()[0] or 0
    shares = list(_slots_in_turn(courses, links, most // at_once + 1))
    slots = shares[0]
    for share in shares[1:]:
        slots = slots.unionByName(share)
    return slots
