"""Convert legacy ARC web archives to WARC, and read WARC files.

Files are loaded with Spark's binary file source and parsed in parallel, each by a single task.
Record ids are derived from a capture's location and content, so task retries write the same bytes.
"""

import gzip
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliofeed.llm.archive_formats import (
    RECORD_SOURCES,
    arc_captures,
    serialize_warc_record,
    warc_records,
)
from heliofeed.llm.frames import private_name
from heliofeed.llm.joins import left_join_lookup
from heliofeed.session import pin

CAPTURE_SCHEMA = (
    "archive string, offset long, version int, record_id string, url string, ip string, "
    "date string, content_type string, payload_digest string, payload_bytes long, "
    "http_headers binary, payload binary, problem string"
)
RECORD_SCHEMA = (
    "archive string, record_id string, record_type string, url string, date string, "
    "refers_to string, payload_digest string, payload_bytes long, payload_sha1 string, "
    "http_headers binary, payload binary, problem string"
)
_BATCH_BYTES = 4 << 20


def read_archive_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``path`` and ``content`` of each file in a folder on any Spark file system."""
    return spark.read.format("binaryFile").load(folder).select("path", "content")


def parse_arc(files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Parse ARC v1 or v2 files into one row per capture, with a WARC record id, date and digest.

    A corrupt header, a truncated record, or a null, empty or non-ARC file yields one row with only
    ``archive``, ``offset`` and ``problem`` set. Duplicate files yield duplicate rows. With
    ``payloads=False`` the parser drops the payloads, and the result is an index of the files.
    """
    return _parse_files(files, arc_captures, CAPTURE_SCHEMA, payloads)


def parse_warc(files: DataFrame, *, payloads: bool = True) -> DataFrame:
    """Parse WARC files into one row per record, reporting corruption in ``problem``.

    Null and empty files yield no rows. ``payload_digest`` is the digest declared by the record.
    ``payload_bytes`` and the hexadecimal ``payload_sha1`` are computed from the actual payload,
    even with ``payloads=False``.
    """
    return _parse_files(files, warc_records, RECORD_SCHEMA, payloads)


def write_warc(
    captures: DataFrame,
    folder: str,
    *,
    index: DataFrame | None = None,
    min_revisit_bytes: int = 1000,
    precedence: Column | None = None,
    file_bytes: int = 32 << 20,
) -> None:
    """Write the valid rows from :func:`parse_arc` as ``.warc.gz`` files in a new folder.

    HTTP captures become response records and all others become resource records. Response payloads
    of at least ``min_revisit_bytes`` are deduplicated: the capture with the highest ``precedence``
    (by default the earliest) keeps its payload, and the others become revisit records referring to
    it. Null precedence ranks lowest, and ties go to the greater record id.

    Each record is a separate gzip member, regardless of size. A file holds at most ``file_bytes``,
    or a single oversized record. Duplicate rows are preserved, and empty input writes no records.
    If ``index`` (the same captures without payloads) is given, it is used to identify revisits so
    that ``captures`` is scanned only once.
    """
    if precedence is None:
        precedence = -F.regexp_replace("date", "[^0-9]", "").cast("long")
    valid_captures = captures.where("problem IS NULL").select(
        *StructType.fromDDL(CAPTURE_SCHEMA).names
    )
    can_revisit = (F.length("http_headers") > 0) & (
        F.col("payload_bytes") >= min_revisit_bytes
    )
    n_copies = F.count("*").alias("n_copies")
    originals = pin(
        (captures if index is None else index)
        .where(F.isnull("problem") & can_revisit)
        .select(
            "payload_digest", precedence.alias("precedence"), "record_id", "url", "date"
        )
        .groupBy(F.col("payload_digest").alias("shared_digest"))
        .agg(
            F.expr("max(struct(precedence, record_id, url, date)) AS original"),
            n_copies,
        )
        .where("n_copies > 1")
        .withColumn("original", F.col("original").dropFields("precedence"))
    )
    # Key captures that cannot be revisits by record id, so common small payloads don't cause skew.
    join_key = F.when(can_revisit, F.col("payload_digest")).otherwise(
        F.col("record_id")
    )
    keyed_captures = valid_captures.withColumn("shared_digest", join_key)
    files = (
        left_join_lookup(
            keyed_captures, originals, "shared_digest", "n_copies", "record_id"
        )
        .withColumn(
            "original", F.expr("IF(record_id != original.record_id, original, NULL)")
        )
        .select(*RECORD_SOURCES)
        .mapInArrow(
            lambda batches: _files(_iter_gzip_members(batches), file_bytes),
            "file binary",
        )
    )
    # The text sink writes bytes unchanged, to any file system, and commits each task once. Its line
    # separator supplies each file's trailing zero byte.
    files.selectExpr("CAST(file AS string)").write.options(
        lineSep="\0", maxRecordsPerFile=1, compression="none"
    ).text(folder)
    _rename_output_files(captures.sparkSession, folder)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add a ``holder`` struct with ``columns`` from the record that stores each row's payload.

    ``records`` is the output of :func:`parse_warc` and should be persisted, since it is scanned
    several times. A record without ``refers_to`` resolves to itself, and a revisit whose original
    is missing gets null. If several originals share an id, the minimum struct is used, so each
    input row is returned exactly once.
    """
    n_revisits = private_name("n_revisits")
    originals = records.where("refers_to IS NULL").withColumn(
        "holder", F.struct(*columns)
    )
    revisits = records.where("refers_to IS NOT NULL").drop("holder")
    lookup = pin(
        originals.select(F.col("record_id").alias("refers_to"), "holder")
        .join(
            revisits.groupBy("refers_to").agg(F.count("*").alias(n_revisits)),
            "refers_to",
        )
        .groupBy("refers_to", n_revisits)
        .agg(F.min("holder").alias("holder"))
    )
    return originals.unionByName(
        left_join_lookup(revisits, lookup, "refers_to", n_revisits, "record_id")
    )


def _parse_files(
    files: DataFrame,
    parse: Callable[[str, bytes], Iterable[dict]],
    ddl: str,
    payloads: bool,
) -> DataFrame:
    spark_schema = StructType(
        [f for f in StructType.fromDDL(ddl) if payloads or f.name != "payload"]
    )
    arrow_schema = to_arrow_schema(spark_schema)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                for row in parse(path.as_py() or "", content.as_py() or b""):
                    rows.append(row)
                    buffered_bytes += len(row.get("payload", b"")) + 512
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files.select("path", "content").mapInArrow(parse_partition, spark_schema)


def _iter_gzip_members(batches: Iterator[pa.RecordBatch]) -> Iterator[bytes]:
    for batch in batches:
        for start in range(0, len(batch), 256):
            for capture in batch.slice(start, 256).to_pylist():
                yield gzip.compress(
                    serialize_warc_record(capture), compresslevel=4, mtime=0
                )


def _files(members: Iterator[bytes], max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Pack gzip members into one row per output file, omitting the trailing zero byte.

    That byte is the high byte of the gzip trailer's ISIZE field. It is nonzero if the last record
    is 16 MiB or larger, in which case an empty member is appended so the file still ends in zero.
    """
    empty_member, buffer = gzip.compress(b"", mtime=0), bytearray()

    def build_file_batch() -> pa.RecordBatch:
        zero_terminated = buffer + empty_member if buffer[-1] else buffer
        return pa.record_batch(
            [pa.array([zero_terminated[:-1]], pa.binary())], ["file"]
        )

    for member in members:
        if buffer and len(buffer) + len(member) + len(empty_member) > max_bytes:
            yield build_file_batch()
            buffer.clear()
        buffer += member
    if buffer:
        yield build_file_batch()


def _rename_output_files(spark: SparkSession, folder: str) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz`` so that other tools recognize them."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
    fs = hadoop_path(folder).getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )
    for status in fs.listStatus(hadoop_path(folder)):
        name = status.getPath().getName()
        if name.endswith(".txt"):
            target_path = hadoop_path(folder, f"{name.removesuffix('.txt')}.warc.gz")
            if not fs.rename(status.getPath(), target_path):
                raise OSError(
                    f"cannot give {name} in {folder} the suffix of an archive"
                )
