"""Web archives (WARC 1.1): a writer, and a data source that reads them.

``write_archives`` writes one record per page. Of pages with the same payload, the one with the smallest id holds it;
the others are ``revisit`` records that name it. ``read_archives`` returns one row per record. Filters on the record
type and on header fields are applied to each record's header, and the payload of an unwanted record is passed over
without being read or decoded.

A null page has an empty payload; a null address has no ``WARC-Target-URI``. Extra columns of the pages are ignored."""

from __future__ import annotations

import posixpath
from collections.abc import Iterator
from dataclasses import dataclass
from urllib.parse import unquote

import pyarrow as pa
import pyarrow.fs as pafs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, Filter, In, InputPartition, IsNotNull, IsNull

from genesieve.llm.storage import saved, shared_path

END = "\r\n\r\n"
BASE32 = "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8" + END
#: Files are read together up to this size, so that many small files don't make many small tasks.
PARTITION_BYTES = 64 << 20

#: Column of a record and the header field that it holds.
FIELDS = {
    "record_type": "WARC-Type",
    "record_id": "WARC-Record-ID",
    "target_uri": "WARC-Target-URI",
    "payload_digest": "WARC-Payload-Digest",
    "payload_length": "Payload-Length",
    "refers_to": "WARC-Refers-To",
    "date": "WARC-Date",
}


def base32_sha1(text: Column) -> Column:
    """SHA-1 in upper-case base 32: four letters for each five hexadecimal digits."""
    five = lambda i: F.conv(F.substring(F.sha1(text.cast("binary")), 5 * i + 1, 5), 16, 10).cast("int")
    letter = lambda v, shift: F.substring(F.lit(BASE32), F.shiftright(v, shift).bitwiseAND(31) + 1, F.lit(1))
    return F.concat_ws("", F.transform(F.array(*map(five, range(8))), lambda v: F.concat(*(letter(v, s) for s in (15, 10, 5, 0)))))


def revisits(digests: DataFrame, least_bytes: int) -> DataFrame:
    """Pages whose payload an earlier page holds, and that page. The smallest id per payload comes from an aggregate,
    so a payload that a large share of pages have in common is never gathered in one task."""
    digests = digests.where(F.col("payload_length") >= least_bytes)
    first = digests.groupBy("digest").agg(F.min("page_id").alias("first_page"), F.count("*").alias("n")).where("n > 1")
    return digests.join(first, "digest").where("page_id > first_page").select(F.col("page_id").alias("revisit_id"), "first_page")


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0) -> None:
    """Write ``pages`` (page_id, url, html) as archives in the folder ``path``; payloads of fewer than ``least_bytes``
    bytes are always written in full."""
    pages = pages.select(
        F.col("page_id").cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
        F.coalesce(F.col("html").cast("string"), F.lit("")).alias("html"),
    ).withColumns({"digest": base32_sha1(F.col("html")), "payload_length": F.octet_length("html")})
    # written first, so that Spark knows their size and need not shuffle the pages for a few of them
    known = saved(revisits(pages.drop("url", "html"), least_bytes), "revisits")
    pages = pages.join(known, F.col("page_id") == F.col("revisit_id"), "left")
    again = F.col("first_page").isNotNull()
    uri = lambda page: F.concat(F.lit("<urn:page:"), page.cast("string"), F.lit(">"))
    address = F.regexp_replace(F.regexp_replace(F.regexp_replace("url", "%", "%25"), "\r", "%0D"), "\n", "%0A")
    block = F.concat(F.lit(HTTP), F.when(again, F.lit("")).otherwise(F.col("html")))
    header = F.concat_ws(
        "\r\n", F.lit("WARC/1.1"),
        F.concat(F.lit("WARC-Type: "), F.when(again, "revisit").otherwise("response")),
        F.concat(F.lit("WARC-Record-ID: "), uri(F.col("page_id"))),
        F.concat(F.lit("WARC-Date: "), F.date_format(F.to_utc_timestamp(F.current_timestamp(), F.current_timezone()), "yyyy-MM-dd'T'HH:mm:ss'Z'")),
        F.concat(F.lit("WARC-Target-URI: "), address),
        F.concat(F.lit("WARC-Payload-Digest: sha1:"), F.col("digest")),
        F.concat(F.lit("WARC-Refers-To: "), uri(F.col("first_page"))),
        F.when(again, F.lit(f"WARC-Profile: {REVISIT_PROFILE}")),
        F.concat(F.lit("Payload-Length: "), F.col("payload_length").cast("string")),
        F.lit("Content-Type: application/http; msgtype=response"),
        F.concat(F.lit("Content-Length: "), F.octet_length(block).cast("string")),
    )
    # the line separator of the text writer is what ends a record
    pages.select(F.concat(header, F.lit(END), block).alias("value")).write.option("lineSep", END).text(path)


@dataclass
class Files(InputPartition):
    paths: list[str]


@dataclass
class HeaderRule:
    """A condition on one header field: the values allowed, or whether the field must be there."""

    field: str
    values: frozenset[str] | None
    present: bool = True

    def allows(self, header: dict[str, str]) -> bool:
        value = header.get(self.field)
        return (value is not None) == self.present and (self.values is None or value in self.values)


def header_value(column: str, header: dict[str, str]) -> str | None:
    value = header.get(FIELDS[column])
    if value is None:
        return None
    return unquote(value) if column == "target_uri" else value.removeprefix("sha1:") if column == "payload_digest" else value


class ArchiveReader(DataSourceReader):
    def __init__(self, path: str, payload: bool):
        self.path, self.payload, self.rules = path, payload, []

    def pushFilters(self, filters: list[Filter]) -> Iterator[Filter]:
        for f in filters:
            column = f.attribute[0] if isinstance(f, (EqualTo, In, IsNotNull, IsNull)) and len(f.attribute) == 1 else None
            if column not in FIELDS or column == "payload_length":
                yield f
            elif isinstance(f, (IsNotNull, IsNull)):
                self.rules.append(HeaderRule(column, None, isinstance(f, IsNotNull)))
            else:
                self.rules.append(HeaderRule(column, frozenset([f.value] if isinstance(f, EqualTo) else f.value)))

    def partitions(self) -> list[Files]:
        fs, root = pafs.FileSystem.from_uri(self.path)
        found = fs.get_file_info(pafs.FileSelector(root, recursive=True))
        files = sorted((f.path, f.size) for f in found if f.is_file and posixpath.basename(f.path)[0] not in "._" and f.size)
        planned, room = [], 0
        for path, size in files:
            if not planned or size > room:
                planned.append(Files([]))
                room = PARTITION_BYTES
            planned[-1].paths.append(path)
            room -= size
        return planned or [Files([])]

    def read(self, partition: Files) -> Iterator[pa.RecordBatch]:
        fs, _ = pafs.FileSystem.from_uri(self.path)
        rows, held = [], 0
        for path in partition.paths:
            with fs.open_input_file(path) as file:
                for row in self.records(file):
                    rows.append(row)
                    held += 500 + len(row["payload"] or b"")
                    if held > 4 << 20:
                        yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)
                        rows, held = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema=SCHEMA)

    def records(self, file: pa.NativeFile) -> Iterator[dict]:
        """Rows for the records that pass every rule. Bytes are fetched in large pieces; of a long unwanted payload,
        what lies beyond the piece at hand is never fetched."""
        end, held, at = END.encode(), b"", 0
        while True:
            while (stop := held.find(end, at)) < 0 and (more := file.read(1 << 20)):
                held, at = held[at:] + more, 0
            if stop < 0:
                return
            lines = held[at:stop].decode().split("\r\n")
            fields = dict(line.split(": ", 1) for line in lines[1:])
            header = {column: value for column in FIELDS if (value := header_value(column, fields)) is not None}
            length, at = int(fields["Content-Length"]), stop + len(end)
            block = None
            if all(HeaderRule.allows(rule, header) for rule in self.rules):
                if self.payload and header.get("record_type") != "revisit":
                    if len(held) < at + length:
                        held, at = held[at:] + file.read(at + length - len(held)), 0
                    block = held[at : at + length]
                    if fields.get("Content-Type", "").startswith("application/http"):
                        block = block[block.find(end) + len(end) :]
                size = header.pop("payload_length", None)
                yield {**dict.fromkeys(FIELDS), **header, "payload_length": None if size is None else int(size), "payload": block}
            at += length + len(end)
            if at > len(held):
                file.seek(file.tell() + at - len(held))
                held, at = b"", 0


class ArchiveSource(DataSource):
    """Reads a folder of uncompressed archives. Option ``payload=false`` leaves out all payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return ", ".join(f"{c} {'long' if c == 'payload_length' else 'string'}" for c in FIELDS) + ", payload binary"

    def reader(self, schema) -> ArchiveReader:
        return ArchiveReader(self.options["path"], self.options.get("payload", "true").lower() == "true")


SCHEMA = pa.schema([(c, pa.int64() if c == "payload_length" else pa.string()) for c in FIELDS] + [("payload", pa.binary())])


def read_archives(spark: SparkSession, path: str, payload: bool = True) -> DataFrame:
    """One row per record below ``path``. This turns on the session's filter push-down for Python data sources, without
    which Spark refuses to read from a source that takes filters."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").option("payload", str(payload).lower()).load(path)


def archived_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write all pages as archives, read these back and say what each page became."""
    path = shared_path(spark, "archives")
    write_archives(spark.read.parquet(f"{base_dir}/pages.parquet"), path)
    records = read_archives(spark, path).where(F.col("record_type").isin("response", "revisit"))
    page = lambda column: F.regexp_extract(column, "<urn:page:(-?[0-9]+)>", 1).cast("long")
    whole = F.col("record_type") == "response"
    return records.select(
        page("record_id").alias("page_id"),
        F.when(whole, F.octet_length("payload").cast("long")).otherwise(F.col("payload_length")).alias("payload_bytes"),
        F.when(whole, base32_sha1(F.col("payload"))).otherwise(F.col("payload_digest")).alias("payload_digest"),
        "record_type", F.when(~whole, page("refers_to")).alias("refers_to"),
    )
