"""Saved text files: launch logs and versions of the rate schedule. All lines are made up for the tests."""

import datetime as dt

from tariffwise.plans.launches import launch_log_lines
from tariffwise.plans.schedules import latest_schedule, schedule_edits

FILES = "path string, content string"
FAMILIES = [(1, "Proton-M", "Titan"), (2, "Proton-M", " Proton "), (3, "Angara", "Angara")]
DAY = dt.date(1999, 3, 4)


def test_launch_log_lines(spark):
    one = "\n".join([
        "#Id\tLaunch_Date\tLV_Type\tLVState",
        "# a comment",
        "1\t1999 Mar  4 1200\tProton-M\tRU",
        "2\t1999 Mar\tAngara\t",
        "",
        "3\t1999 Mar  4\tProton-M",
        "4\t1999 Mar  4?\tProton-M\tRU\tmore",
        "5\t\t\tXX",
        "",
    ])
    other = "\ufeffLVState\tLaunch_Date\tLV_Type\r\nUS\t1999 Mar  4\tUnlisted\r\n"
    files = spark.createDataFrame([("a/launchlog.tsv", one), ("b/launchlog.tsv", other), ("b/other.tsv", one), ("c/launchlog.tsv", "")], FILES)
    families = spark.createDataFrame(FAMILIES, "line_no long, vehicle_name string, family string")
    assert sorted(map(tuple, launch_log_lines(files, families).collect())) == [
        ("a/launchlog.tsv", 3, DAY, "Russia", "RU", "Proton", None),
        ("a/launchlog.tsv", 4, None, "Other", None, "Other", "no_date"),
        ("a/launchlog.tsv", 6, None, None, None, None, "malformed"),
        ("a/launchlog.tsv", 7, None, None, None, None, "malformed"),
        ("a/launchlog.tsv", 8, None, "Other", "XX", "Other", "no_date"),
        ("b/launchlog.tsv", 2, DAY, "United States", "US", "Other", None),
    ]


def _versions(spark):
    header = "start_date,utility,std_offer_rate\n"
    name = "s/{}/standard_offer_{}.csv"
    return spark.createDataFrame([
        (name.format(1, "2020-01-01"), header + "1999-03-04,A,0.1\n1999-03-04,B,0.2\n1999-03-04,C,\n1999-03-04,A,0.3\n"),
        (name.format(2, "2020-01-02"), header + "1999-13-04,A,0.9\n"),  # no such month
        (name.format(3, "2020-01-02"), "start,utility,std_offer_rate\n1999-03-04,A,0.9\n"),
        # Saved from a spreadsheet; A keeps its largest rate, B moves, C is gone, a district without a name is new.
        (name.format(4, "2020-01-03"), "\ufeff" + header.replace("\n", "\r\n") + '1999-03-04,"B",0.25\r\n1999-03-04,A,0.3\r\n1999-03-04,A,0.3\r\n\r\n1999-03-04,,0.5\r\n'),
        ("s/notes.csv", "not a version"),
    ], FILES)


def test_schedule_edits(spark):
    second, third, last = (f"s/{i}/standard_offer_2020-01-0{d}.csv" for i, d in ((2, 2), (3, 2), (4, 3)))
    day = dt.date(2020, 1, 3)
    assert sorted(map(tuple, schedule_edits(_versions(spark)).collect()), key=str) == sorted([
        (second, dt.date(2020, 1, 2), None, None, "rejected", None, None),
        (third, dt.date(2020, 1, 2), None, None, "rejected", None, None),
        (last, day, "B", DAY, "changed", 0.2, 0.25),
        (last, day, "C", DAY, "removed", None, None),
        (last, day, None, DAY, "added", None, 0.5),
    ], key=str)


def test_latest_schedule_keeps_repeats(spark):
    rows = sorted(map(tuple, latest_schedule(_versions(spark)).collect()), key=str)
    assert rows == sorted([(DAY, "B", 0.25), (DAY, "A", 0.3), (DAY, "A", 0.3), (DAY, None, 0.5)], key=str)
