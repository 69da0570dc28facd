"""Session settings and the shared working folder.

Jobs that write intermediate tables, models, stream checkpoints or CSV output put them
under the folder the cluster names in ``spark.checkpoint.dir``: a location every
executor can reach, so a lost executor never takes written state with it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Settings a job of this library expects; a cluster may already carry them.
# The survey has 21 answer columns and every one is parsed from text, so one stage can
# generate a method too large for the JVM's just-in-time compiler (8000 bytes of
# bytecode); such a method runs interpreted, several times slower.  Capping generated
# methods at that size makes Spark split such stages into pieces the JIT compiles.
# Spark lists a folder of many sub-folders with up to 10,000 tasks, one per sub-folder, and a
# stream lists its folder several times per batch.  Fewer tasks with more folders each are faster.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.codegen.hugeMethodLimit": "8000",
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "64",
}


def build_session(master: str | None = None, app_name: str = "stresslens",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, as the session reports it."""
    found = spark.sparkContext.getCheckpointDir()
    if not found:
        found = spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: name a folder every executor can reach"
        )
    return str(found).rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unused folder path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/stresslens/{name}-{uuid.uuid4().hex[:12]}"
