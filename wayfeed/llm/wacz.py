"""Web archives packaged as ZIP files (WACZ): WARC files as stored ZIP members, plus CDXJ indexes of their records.

Reading is split into two steps so that filtering the index reduces I/O. ``read_index`` parses each package's central
directory and converts its index entries to byte ranges within the package. ``read_records`` fetches only those
ranges, scaling the number of tasks per package with its size. Nothing is extracted to disk.

Tasks access files through ``pyarrow.fs``, so paths may be ``file:``, ``hdfs:``, ``s3:`` or ``gs:`` URIs.
"""

from __future__ import annotations

import hashlib
import io
import json
import uuid
import zipfile
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import batched, chain, pairwise

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, struct

from wayfeed.functions import alias_columns, unique_column_name
from wayfeed.llm import warc
from wayfeed.llm.arrays import run_start_mask
from wayfeed.llm.frames import SLICE_BYTES, Columns, id_column, map_stream, text_column
from wayfeed.llm.zip_directory import (
    STORED,
    CorruptArchiveError,
    data_offset,
    inflate,
    read_directory,
    read_member,
    read_range,
)
from wayfeed.operators.joins import lookup_join
from wayfeed.sources.filesystem import HadoopDirectory

_ARCHIVE = "data.warc.gz"
_INDEX = "indexes/index.cdxj"
_INDEX_SUFFIXES = (".cdx", ".cdxj", ".cdx.gz", ".cdxj.gz")
_BYTES_PER_TASK = 8 * 1024 * 1024
_RECORD_SCHEMA = (
    "record_id STRING, record_type STRING, url STRING, date STRING, page_id LONG, refers_to_record STRING, "
    "payload_digest STRING, payload BINARY"
)


def write_packages(
    pages: DataFrame,
    directory: str,
    min_revisit_bytes: int = 0,
    records_per_package: int = 100_000,
) -> DataFrame:
    """Archive rows of ``page_id``, ``url`` and ``html``, and return the manifest of ``package`` files written.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes a
    response record and the rest become revisit records. Each task attempt writes to unique file names, and
    ``directory/manifest`` lists only packages from successful attempts, so executor failures cannot drop or
    duplicate records. The directory must not already contain a manifest.

    Null html is written as an empty payload and a null URL as ``about:blank``. Rows tied for the smallest id all
    become responses, and null ids sort last. Empty input produces no packages. Other columns are ignored.
    """
    spark = pages.sparkSession
    captured_at = datetime.now(UTC)
    df = pages.select(
        *alias_columns(
            page_id=id_column("page_id"),
            url=text_column("url"),
            payload=text_column("html").cast("binary"),
        )
    )
    df = df.select("*", *alias_columns(content="sha2(payload, 256)"))
    by_hash = df.filter(F.length("payload") >= min_revisit_bytes).groupBy("content")
    canonical_ids = (
        by_hash.agg(*alias_columns(first_id="min(page_id)", pages="count(*)"))
        .filter("pages > 1")
        .drop("pages")
    )
    base_uri = HadoopDirectory(spark, directory).arrow_uri()

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        page_iter = (page for batch in batches for page in batch.to_pylist())
        for page in page_iter:
            package = f"{base_uri}/{uuid.uuid4()}.wacz"
            record_count = _write_package(
                package, chain([page], page_iter), records_per_package, captured_at
            )
            yield {"package": [package], "records": [record_count]}

    manifest = map_stream(
        lookup_join(df, canonical_ids, ["content"], "left"),
        write_partition,
        "package STRING, records LONG",
    )
    manifest.write.parquet(f"{directory}/manifest")
    return spark.read.schema(manifest.schema).parquet(f"{directory}/manifest")


def find_packages(spark: SparkSession, directory: str) -> DataFrame:
    """Return the ``package`` paths in the directory's manifest, falling back to a recursive search for ``*.wacz``."""
    if HadoopDirectory(spark, f"{directory}/manifest").exists():
        return spark.read.parquet(f"{directory}/manifest").select("package")
    files = spark.read.load(
        directory, "binaryFile", pathGlobFilter="*.wacz", recursiveFileLookup=True
    )
    return files.select(col("_metadata.file_path").alias("package"))


def read_index(packages: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``url``, ``timestamp``, and ``offset`` and ``length`` within its ``package``.

    Duplicate package paths are read once and nulls are skipped. A corrupt package fails the job with an error that
    includes its path.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for package in (
            package for batch in batches for package in batch["package"].to_pylist()
        ):
            with _open_package(package) as file:
                for entries in batched(_read_index_entries(file), 10_000):
                    columns = zip(
                        ("url", "timestamp", "offset", "length"),
                        zip(*entries, strict=True),
                        strict=True,
                    )
                    yield {"package": [package] * len(entries), **dict(columns)}

    # Path rows are tiny but expensive to process, so the partition count must not depend on the data size.
    package_paths = (
        packages.select("package")
        .dropna()
        .repartition(_get_shuffle_partitions(packages), "package")
        .distinct()
    )
    return map_stream(
        package_paths,
        read_partition,
        "package STRING, url STRING, timestamp STRING, offset LONG, length LONG",
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC record for each index row, validating response payloads against their SHA-1 digests."""

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            offsets, lengths = batch["offset"].to_numpy(), batch["length"].to_numpy()
            is_range_start = run_start_mask(
                batch["package"].dictionary_encode().indices.to_numpy(),
                offsets // SLICE_BYTES,
            )
            is_range_start[1:] |= offsets[1:] != offsets[:-1] + lengths[:-1]
            for start, end in pairwise([*np.flatnonzero(is_range_start), len(batch)]):
                with _open_package(batch["package"][start].as_py()) as file:
                    buffer = io.BytesIO(
                        read_range(file, offsets[start], lengths[start:end].sum())
                    )
                    records = [
                        _record_to_row(warc.parse_record(buffer.read(length)))
                        for length in lengths[start:end]
                    ]
                yield {
                    name: [record[name] for record in records] for name in records[0]
                }

    offset_bucket = expr(f"offset DIV {_BYTES_PER_TASK}")
    ranges = index.select("package", "offset", "length").repartition(
        _get_shuffle_partitions(index), "package", offset_bucket
    )
    return map_stream(
        ranges.sortWithinPartitions("package", "offset"), read_partition, _RECORD_SCHEMA
    )


def resolve_revisits(
    records: DataFrame, shared_columns: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``shared_columns`` to each revisit from its response, and add the response's ``page_id`` as ``refers_to``.

    Revisits are joined to responses on the referenced record id, or on payload digest if there is none. If several
    responses match, the one with the smallest page id is used; if none match, these columns are null. Other records
    pass through with a null ``refers_to``. An existing ``refers_to`` column is replaced. ``records`` is scanned
    several times, so persist it first.
    """
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_key = unique_column_name("_key", records)
    ref_column = "refers_to"
    records = records.drop(ref_column)
    revisits = records.filter(is_revisit).withColumn(
        join_key, coalesce("refers_to_record", "payload_digest")
    )
    responses = records.filter("record_type = 'response'").select(
        explode(array("record_id", "payload_digest")).alias(join_key),
        struct("page_id", *shared_columns).alias(ref_column),
    )
    matches = (
        lookup_join(responses, revisits.select(join_key).distinct(), [join_key], "semi")
        .groupBy(join_key)
        .agg(F.min(ref_column).alias(ref_column))
    )
    resolved_columns = {name: col(ref_column)[name] for name in shared_columns} | {
        ref_column: col(ref_column)["page_id"]
    }
    resolved = (
        lookup_join(revisits, matches, [join_key], "left")
        .withColumns(resolved_columns)
        .drop(join_key)
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = _resolve_file_system(package)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except CorruptArchiveError as error:
            raise CorruptArchiveError(f"{package}: {error}") from error


def _read_index_entries(file: pa.NativeFile) -> Iterator[tuple[str, str, int, int]]:
    members = read_directory(file)
    indexes = [
        member
        for member in members.values()
        if member.name.startswith("indexes/") and member.name.endswith(_INDEX_SUFFIXES)
    ]
    if not indexes:
        raise CorruptArchiveError("The package has no index")
    archives = {
        name.removeprefix("archive/"): (data_offset(file, member), member.size)
        for name, member in members.items()
        if name.startswith("archive/") and member.method == STORED
    }
    for index in indexes:
        chunks = read_member(file, index)
        for line in _iter_cdxj_lines(
            inflate(chunks, warc.GZIP_WBITS) if index.name.endswith(".gz") else chunks
        ):
            try:
                _, timestamp, entry_json = line.split(" ", 2)
                entry = json.loads(entry_json)
                (start, size), offset, length = (
                    archives[entry["filename"]],
                    int(entry["offset"]),
                    int(entry["length"]),
                )
            except (ValueError, KeyError) as error:
                raise CorruptArchiveError(
                    f"An index line names no record of a stored archive: {line[:200]}"
                ) from error
            if not 0 <= offset < offset + length <= size:
                raise CorruptArchiveError(
                    f"An index line points outside its archive: {line[:200]}"
                )
            yield entry.get("url"), timestamp, start + offset, length


def _iter_cdxj_lines(chunks: Iterable[bytes]) -> Iterator[str]:
    """Yield the entries of a CDXJ stream, skipping blank lines and metadata lines."""
    partial_line = b""
    for chunk in chain(chunks, [b"\n"]):
        *lines, partial_line = (partial_line + chunk).split(b"\n")
        yield from (
            line.decode(errors="replace")
            for line in lines
            if line.strip() and not line.startswith(b"!")
        )


def _record_to_row(record: warc.Record) -> dict[str, object]:
    fields = record.fields
    record_type = fields.get("warc-type")
    digest = fields.get("warc-payload-digest")
    page_id = fields.get("page-id")
    if record_type == "response":
        expected_digest = digest or ""
        digest = warc.payload_digest(record.payload)
        if (
            expected_digest.startswith("sha1:")
            and len(expected_digest) == len(digest)
            and expected_digest != digest
        ):
            raise CorruptArchiveError(
                f"The payload of {fields.get('warc-record-id')} does not match its digest"
            )
    return {
        "record_id": fields.get("warc-record-id"),
        "record_type": record_type,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "page_id": int(page_id) if page_id else None,
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_digest": digest,
        "payload": record.payload,
    }


def _write_package(
    package: str, pages: Iterator[dict], max_records: int, captured_at: datetime
) -> int:
    """Stream up to ``max_records`` pages into one package and return the number written."""
    file_system, path = _resolve_file_system(package)
    file_system.create_dir(path.rpartition("/")[0])
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    index_lines, size, checksum = [], 0, hashlib.sha256()
    with file_system.open_output_stream(
        path, buffer_size=SLICE_BYTES
    ) as out, zipfile.ZipFile(out, "w") as zip_file:
        with zip_file.open(f"archive/{_ARCHIVE}", "w", force_zip64=True) as archive:
            for _, page in zip(range(max_records), pages, strict=False):
                fields = _build_header_fields(page, date)
                record, uri = (
                    warc.format_record(fields, page["payload"]),
                    fields["WARC-Target-URI"],
                )
                entry = {
                    "url": uri,
                    "mime": (
                        "text/html"
                        if fields["WARC-Type"] == "response"
                        else "warc/revisit"
                    ),
                    "status": 200,
                    "digest": fields["WARC-Payload-Digest"],
                    "filename": _ARCHIVE,
                    "offset": size,
                    "length": len(record),
                }
                index_lines.append(
                    f"{warc.surt_key(uri)} {timestamp} {json.dumps(entry)}\n".encode()
                )
                size += archive.write(record)
                checksum.update(record)
        index_bytes = b"".join(sorted(index_lines))
        zip_file.writestr(_INDEX, index_bytes)
        resources = [
            {
                "name": name.rpartition("/")[2],
                "path": name,
                "hash": f"sha256:{digest.hexdigest()}",
                "bytes": length,
            }
            for name, digest, length in (
                (f"archive/{_ARCHIVE}", checksum, size),
                (_INDEX, hashlib.sha256(index_bytes), len(index_bytes)),
            )
        ]
        metadata = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "created": date,
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _build_header_fields(page: dict, date: str) -> dict[str, object]:
    def build_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{date}/{page_id}/{page['content']}').urn}>"

    is_revisit = page["first_id"] not in (None, page["page_id"])
    return {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": build_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": warc.target_uri(page["url"]),
        "WARC-Payload-Digest": warc.payload_digest(page["payload"]),
        "WARC-Profile": warc.IDENTICAL_PAYLOAD_PROFILE if is_revisit else None,
        "WARC-Refers-To": build_record_id(page["first_id"]) if is_revisit else None,
        "Page-ID": page["page_id"],
    }
