"""Incremental ingestion of landed CSV files whose headers drift.

New files under a landing folder (read recursively) are picked up by a file
stream whose checkpoint records every file taken, so each file is ingested
once across runs, stops and restarts. Each micro-batch is processed as a
batch job (``foreachBatch``):

1. Every line is read as text with its file path. A file's header is its first
   line: the lowest row sequence number among rows read from the file's first
   block. Headers are aggregated to one small row per file, so the data lines
   themselves are never shuffled.
2. Data lines are split as CSV and bound to columns by the names in their own
   file's header (byte-order mark and quotes removed, upper and lower case
   alike), so reordered, missing and new columns all land in the right place.
3. A column named in the schema hints has the hint's type. Values are cast with
   ``try_cast``; one that is unreadable as its column's type becomes NULL and its
   text is kept in ``_rescued_data`` (a JSON object of column to text), so nothing
   is lost. Values of a column named like one of the lineage columns are kept
   there too, and so is the whole line when it has more fields than the header.
   An empty line is a row of NULLs.
4. Any other column is stored as text. Which types its values fit is observed
   while they are written, merged with what earlier batches showed, and stored
   in the schema log. Reading casts the text to the first type that all values
   fit. The same files give the same table, in whatever order and in however
   many micro-batches they arrive.
5. The rows overwrite the partition ``_ingest_batch=<batch id>`` of the bronze
   folder, so a micro-batch replayed after a failure replaces its own output
   instead of adding to it. ``compact`` merges the small files of many batches.

Every micro-batch also writes one audit record (files, start and end time)
as a small file named by its batch id, so a replay replaces it.
"""

from __future__ import annotations

import json
from collections.abc import Iterable
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.utils import AnalysisException

from tierline.functions.inference import all_misfits, canonical_order, inferred_type, merged
from tierline.session import setting
from tierline.sources.compaction import MERGED_BATCH, TARGET_BYTES, BatchFolder
from tierline.sources.storage import write_small_file
from tierline.streaming.sinks import BATCH_COLUMN, write_batch_partition
from tierline.streaming.triggers import AVAILABLE_NOW, run_with_trigger

RESCUED = "_rescued_data"
# Key under which ``_rescued_data`` keeps a line with more fields than its header.
WHOLE_LINE = "_line"
LINEAGE = ["_ingest_timestamp", "_source_file", "_source_path"]

AUDIT_SCHEMA = "batch_id long, files long, started_at timestamp, finished_at timestamp"
SCHEMA_LOG = "version long, columns array<struct<name: string, declared: string, misfits: int>>"


def header_names(header: Column) -> Column:
    """Column names of a CSV header line: BOM dropped, fields trimmed and unquoted."""
    text = F.regexp_replace(header, "^\ufeff", "")
    return F.transform(F.split(text, ","), lambda x: F.regexp_replace(F.trim(x), '^"(.*)"$', "$1"))


def _small_frame(spark: SparkSession, schema: dict[str, str], rows: list[tuple]) -> DataFrame:
    """Rows known to the driver as a frame with the given column types; unlike ``createDataFrame`` it starts no Python workers."""
    named = json.dumps([dict(zip(schema, row, strict=True)) for row in rows])
    row_type = ", ".join(f"{name}: {data_type}" for name, data_type in schema.items())
    return spark.range(1, numPartitions=1).select(F.inline(F.from_json(F.lit(named), f"array<struct<{row_type}>>")))


def _places(names: list[str], wanted: list[str]) -> list[int | None]:
    """Where each wanted name first stands among ``names``; None if it does not."""
    return [names.index(n) if n in names else None for n in wanted]


@dataclass(frozen=True)
class SeenColumn:
    """A column of the landed files: its declared type, or what its values so far tell about its type."""

    name: str
    declared: str | None
    misfits: int | None = None

    @property
    def data_type(self) -> str:
        return self.declared or inferred_type(self.misfits)

    def seen_again(self, other: SeenColumn) -> SeenColumn:
        """Both observations together: the spelling with more small letters, and the declared type that the column was first stored with."""
        return SeenColumn(max(self.name, other.name), self.declared, merged(self.misfits, other.misfits))


@dataclass
class CsvFileIngest:
    """One schema-evolving ingestion from ``landing`` into ``bronze_path``."""

    spark: SparkSession
    landing: str
    bronze_path: str
    checkpoint: str
    schema_log: str
    audit_path: str
    schema_hints: dict[str, str] = field(default_factory=dict)
    max_files_per_trigger: int = 1000
    # A file this much older than the newest one seen is skipped by file streams.
    max_file_age: str = "3650d"
    #: Whether ``run`` was called before, and the ids of the micro-batches that its last call wrote.
    has_run: bool = field(default=False, init=False)
    batches_written: list[int] = field(default_factory=list, init=False)
    _seen: dict[str, SeenColumn] | None = field(default=None, init=False, repr=False)

    # ------------------------------------------------------------ schema store

    def _columns_seen(self) -> dict[str, SeenColumn]:
        """All columns of the schema log by lower-case name, merged over its versions.

        Read from the log once, then kept in memory as batches extend it.
        """
        if self._seen is None:
            try:
                versions = self.spark.read.schema(SCHEMA_LOG).json(self.schema_log).orderBy("version").collect()
            except AnalysisException:
                versions = []
            self._seen = {}
            for version in versions:
                self._seen = self._with(SeenColumn(**c.asDict()) for c in version["columns"])
        return self._seen

    def _with(self, columns: Iterable[SeenColumn]) -> dict[str, SeenColumn]:
        out = dict(self._columns_seen())
        for c in columns:
            key = c.name.lower()
            out[key] = out[key].seen_again(c) if key in out else c
        return out

    def _store_seen(self, version: int, seen: dict[str, SeenColumn]) -> None:
        """Add a version to the schema log that holds what this batch changed, if anything."""
        changed = [c for key, c in seen.items() if self._columns_seen().get(key) != c]
        if changed:
            record = {"version": version, "columns": [asdict(c) for c in changed]}
            write_small_file(self.spark, f"{self.schema_log}/version-{version:010d}.json", json.dumps(record) + "\n")
            self._seen = seen

    def _in_order(self) -> list[SeenColumn]:
        seen = self._columns_seen()
        return [seen[n] for n in canonical_order(seen, self.schema_hints)]

    def stored_columns(self) -> list[tuple[str, str]]:
        """Column names and types: those with a hint in the order of the hints, then the others by name."""
        return [(c.name, c.data_type) for c in self._in_order()]

    def bronze_schema(self) -> str:
        """DDL of the bronze files: the columns as stored, rescued data and lineage, then the batch columns."""
        ddl = ", ".join(f"`{c.name}` {c.declared or 'string'}" for c in self._in_order())
        extra = f"{RESCUED} string, _ingest_timestamp timestamp, _source_file string, _source_path string, {MERGED_BATCH} long, {BATCH_COLUMN} long"
        return f"{ddl}, {extra}" if ddl else extra

    def bronze_columns(self) -> list[str]:
        """SQL expressions that turn rows of the bronze files into bronze rows, with the types that fit every value so far."""
        typed = [f"`{c.name}`" if c.declared else f"CAST(`{c.name}` AS {c.data_type}) AS `{c.name}`" for c in self._in_order()]
        return [*typed, RESCUED, *LINEAGE, f"coalesce({MERGED_BATCH}, {BATCH_COLUMN}) AS {BATCH_COLUMN}"]

    # ------------------------------------------------------------ micro-batch

    def _process(self, batch: DataFrame, batch_id: int) -> None:
        started = datetime.now(timezone.utc)
        lines = batch.withColumn("_seq", F.monotonically_increasing_id())
        # One small row per file of this micro-batch, so at most
        # max_files_per_trigger rows reach the driver; the data lines never do.
        heads = (
            lines.filter(F.col("_block") == 0)
            .groupBy("_source_path")
            .agg(F.min_by("line", "_seq").alias("_header"), F.min("_seq").alias("_header_seq"))
            .select("_source_path", "_header_seq", header_names(F.col("_header")).alias("_names"))
            .collect()
        )
        if not heads:
            return
        files = len(heads)
        headers = sorted({tuple(h["_names"]) for h in heads})
        width = 1 + max(len(h) for h in headers)  # one more, to notice fields beyond the header
        reserved = {n.lower() for n in (RESCUED, *LINEAGE, BATCH_COLUMN)}
        hints = {n.lower(): (n, t) for n, t in self.schema_hints.items()}
        named = {n for header in headers for n in header if n and n.lower() not in reserved}
        here = self._with(SeenColumn(*hints.get(n.lower(), (n, None))) for n in sorted(named))
        columns = list(here.values())
        inferred = [c.name for c in columns if not c.declared]
        clashing = sorted({n for header in headers for n in header if n.lower() in reserved})

        # What differs between micro-batches or files comes as rows, not as part of the
        # query, so that Spark compiles the query once for all micro-batches.
        wanted = [n.lower() for n in [*(c.name for c in columns), *clashing]]
        places = {header: _places([n.lower() for n in header], wanted) for header in headers}
        head_type = {"_source_path": "string", "_header_seq": "bigint", "_named": "int", "_places": "array<int>", "_ingest_timestamp": "timestamp"}
        rows = [(h["_source_path"], h["_header_seq"], len(h["_names"]), places[tuple(h["_names"])], started.isoformat()) for h in heads]
        head_rows = _small_frame(self.spark, head_type, rows)
        data = lines.join(F.broadcast(head_rows), "_source_path").where("_seq <> _header_seq")
        # parse each line once, then lay the fields out as an array
        fields = [f"_f{i}" for i in range(width)]
        data = data.selectExpr(
            "*",
            f"""from_csv(line, '{" string, ".join(fields)} string', map('mode', 'PERMISSIVE', 'escape', '"')) AS _parsed""",
            f"array({', '.join(f'_parsed.{f}' for f in fields)}) AS _fields",
            *[f"nullif(get(_fields, _places[{i}]), '') AS _v{i}" for i in range(len(wanted))],
        )

        rescue = [(c.name, f"CASE WHEN try_cast(_v{i} AS {c.declared}) IS NULL THEN _v{i} END") for i, c in enumerate(columns) if c.declared]
        rescue += [(n, f"_v{i}") for i, n in enumerate(clashing, len(columns))]
        rescue.append((WHOLE_LINE, f"CASE WHEN exists(slice(_fields, _named + 1, {width}), x -> x <> '') THEN line END"))
        data = data.withColumns({"_keys": F.array(*[F.lit(k) for k, _ in rescue]), "_rescue": F.expr(f"array({', '.join(v for _, v in rescue)})")})
        rescued = "to_json(map_from_arrays(filter(_keys, (k, i) -> _rescue[i] IS NOT NULL), array_compact(_rescue)))"
        out = data.selectExpr(
            *[f"try_cast(_v{i} AS {c.declared or 'string'})" for i, c in enumerate(columns)],
            f"CASE WHEN exists(_rescue, v -> v IS NOT NULL) THEN {rescued} END",
            *LINEAGE,
        ).toDF(*[c.name for c in columns], RESCUED, *LINEAGE)
        types = Observation()
        if inferred:
            out = out.observe(types, *[all_misfits(F.col(f"`{n}`")).alias(n) for n in inferred])
        write_batch_partition(out, self.bronze_path, batch_id, BATCH_COLUMN)
        self.batches_written.append(batch_id)
        if inferred:
            observed = types.get
            here = here | {n.lower(): replace(here[n.lower()], misfits=merged(here[n.lower()].misfits, observed[n])) for n in inferred}
        self._store_seen(batch_id, here)  # only after the write, so that a failed batch leaves no schema behind
        finished = datetime.now(timezone.utc)
        record = {"batch_id": batch_id, "files": files, "started_at": started.isoformat(), "finished_at": finished.isoformat()}
        write_small_file(self.spark, f"{self.audit_path}/batch-{batch_id:010d}.json", json.dumps(record) + "\n")

    # ------------------------------------------------------------ running

    def stream(self) -> DataFrame:
        """New landed files as text lines with their file path, name and block offset."""
        return (
            self.spark.readStream.format("text")
            .option("recursiveFileLookup", True)
            .option("maxFilesPerTrigger", self.max_files_per_trigger)
            .option("maxFileAge", self.max_file_age)
            .load(self.landing)
            .select(
                F.col("value").alias("line"),
                F.col("_metadata.file_path").alias("_source_path"),
                F.col("_metadata.file_name").alias("_source_file"),
                F.col("_metadata.file_block_start").alias("_block"),
            )
        )

    def run(self, trigger: str = AVAILABLE_NOW) -> StreamingQuery:
        self._seen, self.has_run, self.batches_written = None, True, []
        writer = self.stream().writeStream.foreachBatch(self._process).option("checkpointLocation", self.checkpoint)
        # A micro-batch names each of its files, and Spark would look each one up in a task of its own.
        with setting(self.spark, "spark.sql.sources.parallelPartitionDiscovery.parallelism", self.spark.sparkContext.defaultParallelism):
            return run_with_trigger(writer, trigger)

    @property
    def folder(self) -> BatchFolder:
        return BatchFolder(self.spark, self.bronze_path, BATCH_COLUMN)

    def _stored_rows(self) -> DataFrame:
        return self.spark.read.schema(self.bronze_schema()).parquet(self.bronze_path)

    def read_bronze(self, data_file: str | None = None) -> DataFrame:
        """All ingested rows with the types that fit every value so far; older files read missing columns as NULL.

        ``data_file`` names a further column for the bronze file that holds the row.
        """
        live = self.folder.live()  # before the files are listed, so that none of those it names is missing
        extra = [f"_metadata.file_name AS `{data_file}`"] if data_file else []
        try:
            return self._stored_rows().where(live).selectExpr(*self.bronze_columns(), *extra)
        except AnalysisException:
            rows = self.spark.createDataFrame([], self.bronze_schema()).selectExpr(*self.bronze_columns())
            return rows.withColumn(data_file, F.lit(None).cast("string")) if data_file else rows

    def compact(self, target_bytes: int = TARGET_BYTES) -> list[int]:
        """Merge small bronze files of finished micro-batches; returns the partitions written, none if there is nothing to merge."""
        self._seen = None
        finished = self.read_audit().select("batch_id")
        return self.folder.compact(self._stored_rows(), target_bytes, finished) if finished.head(1) else []

    def read_audit(self) -> DataFrame:
        """One row per micro-batch; a replayed batch has overwritten its own record."""
        try:
            return self.spark.read.schema(AUDIT_SCHEMA).json(self.audit_path)
        except AnalysisException:
            return self.spark.createDataFrame([], AUDIT_SCHEMA)


def micro_batch_audit(ingest: CsvFileIngest) -> DataFrame:
    """Rows, files and duration of each micro-batch of an ingestion, as a table.

    Row counts come from the bronze partitions (a partition-column aggregate),
    times from the audit log written by each micro-batch.
    """
    rows = ingest.read_bronze().groupBy(F.col(BATCH_COLUMN).alias("batch_id")).agg(F.count(F.lit(1)).alias("row_count"))
    audit = ingest.read_audit()
    joined = audit.join(rows, "batch_id", "left")
    return joined.select(
        "batch_id",
        F.coalesce("row_count", F.lit(0)).cast("bigint").alias("row_count"),
        "files",
        "started_at",
        "finished_at",
        ((F.unix_micros("finished_at") - F.unix_micros("started_at")) / 1000.0).alias("duration_ms"),
    )
