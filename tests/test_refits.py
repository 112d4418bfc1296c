"""Repeated fits and jobs from text to text, against plain models and the table jobs."""

from __future__ import annotations

import datetime
import math
import os
import tempfile

import pytest
from centrum.sources import cluster_lists


@pytest.fixture
def folder():
    return tempfile.mkdtemp(prefix="run-")


@pytest.mark.parametrize("split", ["64b", "128m"])
def test_fields_of_long_lines_are_numbered_across_tasks(spark, folder, split):
    long = "h" + "".join(f"|{i},{-i}" for i in range(400))
    texts = {
        "a": [f"c|1,2|3,4\n\nx\ny\n|5,6||7,8||\n{long}\n{long}|9,9", "d|1,1\n|", "last|2,2\n"], "b": ["one|1,x|2,2\r\n"],
        "c": ["|||\n|\nh|é,1|3,3|"], "d": [long + "\n"], "e": ["\n"], "f": ["no members"],
    }
    for name, parts in texts.items():
        os.makedirs(f"{folder}/lists/list_file={name}")
        for i, text in enumerate(parts):
            with open(f"{folder}/lists/list_file={name}/part-{i}", "w", newline="", encoding="utf-8") as f:
                f.write(text)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        found = cluster_lists.read_text_members(spark, folder + "/lists").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    wanted = cluster_lists.members_of(cluster_lists.read_text(spark, folder + "/lists")).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, map(tuple, wanted)))
