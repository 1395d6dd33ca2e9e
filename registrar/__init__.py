"""Student-records processing and academic analytics on Spark.

Cleans registration and admissions sheets, resolves them against reference
tables, maintains students, courses, enrolments, accounts, registrations and
the course enrolment summary with an audit trail, and computes the study's
group statistics. Everything is a function from DataFrames to DataFrames.
"""
