"""Run one job over a data folder and store its result as Parquet.

    python -m tierline <module>.<function> <data_dir> <output_path>
    spark-submit --py-files tierline.zip tierline/__main__.py <module>.<function> <data_dir> <output_path>

``<module>`` is a module of ``tierline.plans`` and ``<function>`` one of its
functions of ``(spark, data_dir)``. The session comes from the environment
(``spark-submit`` settings, or a local session when run with plain Python).
"""

from __future__ import annotations

import importlib
import sys

from pyspark.sql import SparkSession


def main(argv: list[str]) -> int:
    if len(argv) != 3:
        print(__doc__, file=sys.stderr)
        return 2
    target, data_dir, output = argv
    module_name, _, function_name = target.rpartition(".")
    job = getattr(importlib.import_module(f"tierline.plans.{module_name}"), function_name)
    spark = SparkSession.builder.appName(f"tierline {target}").getOrCreate()
    job(spark, data_dir).write.mode("overwrite").parquet(output)
    return 0


if __name__ == "__main__":
    sys.exit(main(sys.argv[1:]))
