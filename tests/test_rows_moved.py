"""How much jobs move between tasks, taken from Spark's event log."""

import json
import os
import subprocess
import sys

import pytest

RUN = """
import sys
from pyspark.sql import SparkSession
folder = sys.argv[1]
settings = {
    "spark.ui.enabled": "false", "spark.sql.shuffle.partitions": "4", "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.checkpoint.dir": folder + "/kept", "spark.sql.warehouse.dir": folder + "/tables", "spark.eventLog.enabled": "true",
    "spark.eventLog.dir": "file://" + folder, "spark.eventLog.rolling.enabled": "false", "spark.eventLog.compress": "false",
}
spark = SparkSession.builder.master("local[4]").config(map=settings).getOrCreate()
"""

# 1,000 groups of five pages that all link to each other, a chain of 24 pages and a ring of 16.
GRAPH = """
from batchworks.plans import link_structure
rows = [(i, [j for j in range(i - i % 5, i - i % 5 + 5) if j != i]) for i in range(5000)]
rows += [(10_000 + i, [10_001 + i]) for i in range(23)] + [(20_000 + i, [20_000 + (i + 1) % 16]) for i in range(16)]
links = spark.createDataFrame(rows, "page_id long, links array<long>")
"""


def megabytes_moved(folder, job):
    env = os.environ | {"PYTHONPATH": os.pathsep.join(sys.path)}
    subprocess.run([sys.executable, "-c", RUN + job + "\nspark.stop()", str(folder)], env=env, check=True, timeout=600)
    log = next(path for path in folder.iterdir() if path.is_file() and not path.name.startswith("."))
    ended = (json.loads(line) for line in log.read_text().splitlines() if '"SparkListenerTaskEnd"' in line)
    return sum(task["Task Metrics"]["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in ended) / 1e6


@pytest.mark.parametrize(("job", "most"), [("link_core_numbers", 1.2), ("mutual_link_groups", 2)])
def test_settled_pages_are_not_sent_again(tmp_path, job, most):
    assert megabytes_moved(tmp_path, GRAPH + f"assert link_structure.{job}(links).count() == 5040") < most


# 2,000 sets of eight long words, of which no two are similar.
SETS = """
from batchworks.plans.similar_titles import similar_word_sets
words = "sort_array(transform(sequence(1, 8), i -> sha2(string(id * 8 + i), 256))) as words"
assert similar_word_sets(spark.range(2000).selectExpr(words, "1L as titles")).count() == 0
"""


def test_words_are_not_sent_with_every_group(tmp_path):
    assert megabytes_moved(tmp_path, SETS) < 6
