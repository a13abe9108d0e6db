"""Write web records to Zstandard-compressed WARC archives and read them back.

Each archive starts with a skippable frame that holds a Zstandard dictionary built from the
archive's own first records; every record follows as a frame of its own, compressed with that
dictionary, so a reader can start at any record. Of records with the same payload, the one
with the largest id is stored in full and the others refer to it as revisits.

Executors write archives of at most about ``archive_bytes`` to the shared folder, under names
that are new in each attempt; the table of archives lists only those of tasks that finished,
so a lost executor leaves at most files that nobody reads. Both directions stream: a task
holds ``SAMPLE_BYTES`` for the dictionary and one record beyond that.

A null payload is empty, a null or odd URI is written without line breaks, and a record whose
id is null is kept as such, counting as smaller than any other. Records that repeat the id and
payload of a full record are full records too.
"""

from __future__ import annotations

import base64
import hashlib
import io
import struct
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlens.llm.texts import map_partitions, rows_of
from orderlens.session import materialize, new_path
from orderlens.storage import open_store, qualified

ARCHIVE_BYTES = 256 << 20
SAMPLE_BYTES = 1 << 20
DICTIONARY_BYTES = 32 << 10
_DICTIONARY_FRAME = 0x184D2A5D  # the skippable frame that WARC readers expect a dictionary in
_LEVEL = 3
# Record ids are UUIDs whose lower half is the number; the upper half tells a null id.
_NUMBERED, _UNNUMBERED = 0x6F72_6465_726C_8E73, 0x6F72_6465_726C_8E00
_RECORDS = (
    "id bigint, uri string, record_type string, refers_to bigint, "
    "payload_bytes bigint, payload_digest string, payload binary"
)


def _record_urn(number: int | None) -> str:
    high = _UNNUMBERED if number is None else _NUMBERED
    return f"<urn:uuid:{uuid.UUID(int=high << 64 | (number or 0) % (1 << 64))}>"


def _record_number(urn: str | None) -> int | None:
    if urn is None or (value := uuid.UUID(urn.strip("<>")).int) >> 64 != _NUMBERED:
        return None
    low = value % (1 << 64)
    return low - (1 << 64) if low >> 63 else low


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def encode_record(number: int | None, uri: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One WARC record; a revisit has the HTTP header of the payload but not the payload."""
    http = (
        "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
        f"Content-Length: {len(payload)}\r\n\r\n"
    ).encode()
    block = http if refers_to is not None else http + payload
    fields = [
        ("WARC-Type", "response" if refers_to is None else "revisit"),
        ("WARC-Record-ID", _record_urn(number)),
        ("WARC-Date", date),
        ("WARC-Target-URI", None if uri is None else "".join(uri.splitlines())),
        ("WARC-Payload-Digest", f"sha1:{_digest(payload)}"),
        ("Content-Type", "application/http;msgtype=response"),
        ("Content-Length", str(len(block))),
    ]
    if refers_to is not None:
        fields += [
            ("WARC-Refers-To", _record_urn(refers_to)),
            ("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
        ]
    head = "".join(f"{name}: {value}\r\n" for name, value in fields if value is not None)
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _dictionary(sample: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from sampled records, or None if they are too few to build one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, sample)
    except zstandard.ZstdError:
        return None


class _Rest(io.RawIOBase):
    """Bytes already read, then the rest of a stream."""

    def __init__(self, start: bytes, source):
        self.start, self.source = start, source

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data, self.start = self.start[: len(buffer)], self.start[len(buffer) :]
        data = data or self.source.read(len(buffer))
        buffer[: len(data)] = data
        return len(data)


class _Archive:
    """One archive being written."""

    def __init__(self, root: str, sample: list[bytes]):
        self.path = f"{root}/{uuid.uuid4().hex}.warc.zst"
        store, inner = open_store(self.path)
        self.out = store.open_output_stream(inner, compression=None)
        self.written = self.records = 0
        trained = _dictionary(sample)
        if trained is not None:
            content = trained.as_bytes()
            self.out.write(struct.pack("<II", _DICTIONARY_FRAME, len(content)) + content)
        self.compressor = zstandard.ZstdCompressor(level=_LEVEL, dict_data=trained)
        for record in sample:
            self.add(record)

    def add(self, record: bytes) -> None:
        self.written += self.out.write(self.compressor.compress(record)) or 0
        self.records += 1

    def close(self) -> tuple[list, list]:
        self.out.close()
        return [self.path], [self.records]


def _write(root: str, date: str, archive_bytes: int):
    def write(batches) -> Iterator[tuple]:
        archive, sample, sampled, size = None, [], 0, 0
        for number, uri, payload, refers_to in rows_of(batches):
            record = encode_record(number, uri, payload or b"", refers_to, date)
            size += len(record)
            if archive is not None:
                archive.add(record)
            else:
                sample.append(record)
                sampled += len(record)
                if sampled >= min(SAMPLE_BYTES, archive_bytes):
                    archive, sample = _Archive(root, sample), []
            if size >= archive_bytes and archive is not None:
                yield archive.close()
                archive, sampled, size = None, 0, 0
        if sample:
            archive = _Archive(root, sample)
        if archive is not None:
            yield archive.close()

    return write


def write_archives(
    records: DataFrame,
    root: str | None = None,
    min_revisit_bytes: int = 0,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write (id, uri, payload) records under ``root``; returns the archives: path and records.

    Payloads under ``min_revisit_bytes`` are always stored in full. Without ``root`` the
    archives go to a new folder of the session's work folder.
    """
    spark = records.sparkSession
    root = qualified(spark, root or new_path(spark, "archives"))
    store, inner = open_store(root)
    store.create_dir(inner, recursive=True)
    payload = F.coalesce(F.col("payload"), F.lit(b""))
    rows = records.select("id", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"))
    repeated = materialize(
        rows.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("id").alias("full_id"), F.count("*").alias("copies"))
        .where("copies > 1")
        .drop("copies"),
        "repeated-payloads",
    )
    refers_to = F.when(F.col("id").isNull() | (F.col("id") < F.col("full_id")), F.col("full_id"))
    marked = rows.join(repeated, "digest", "left").select("id", "uri", "payload", refers_to)
    date = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    written = map_partitions(marked, _write(root, date, archive_bytes), "path string, records bigint")
    return materialize(written, "archive-list")


def _head(stream, first: bytes) -> dict[str, str]:
    """Header fields up to the empty line."""
    lines = [first]
    while (line := stream.readline()).strip():
        lines.append(line)
    pairs = (line.decode().split(":", 1) for line in lines[1:])
    return {name.strip().lower(): value.strip() for name, value in pairs}


def read_archive(path: str) -> Iterator[tuple]:
    """The records of one archive: id, uri, type, id referred to, payload size, digest, payload."""
    store, inner = open_store(path)
    with store.open_input_stream(inner, compression=None) as source:
        start = source.read(8)
        magic, size = struct.unpack("<II", start) if len(start) == 8 else (0, 0)
        found = None
        if magic == _DICTIONARY_FRAME:
            found, start = zstandard.ZstdCompressionDict(source.read(size)), b""
        frames = io.BufferedReader(_Rest(start, source), 1 << 16)
        plain = zstandard.ZstdDecompressor(dict_data=found).stream_reader(frames, read_across_frames=True)
        stream = io.BufferedReader(plain, 1 << 16)
        while first := stream.readline():
            if not first.strip():
                continue
            fields = _head(stream, first)
            block = stream.read(int(fields["content-length"]))
            http, _, payload = block.partition(b"\r\n\r\n")
            length = int(_head(io.BytesIO(http.partition(b"\r\n")[2]), b"")["content-length"])
            digest = fields["warc-payload-digest"].removeprefix("sha1:")
            full = fields["warc-type"] == "response"
            if full and (len(payload) != length or _digest(payload) != digest):
                raise ValueError(f"{path}: record {fields['warc-record-id']} is damaged")
            yield (
                _record_number(fields["warc-record-id"]),
                fields.get("warc-target-uri"),
                fields["warc-type"],
                _record_number(fields.get("warc-refers-to")),
                length,
                digest,
                payload if full else None,
            )


def _read(with_payload: bool):
    def read(batches) -> Iterator[tuple]:
        for (path,) in rows_of(batches):
            rows, size = [], 0
            for record in read_archive(path):
                rows.append(record if with_payload else (*record[:-1], None))
                size += len(record[-1] or b"") if with_payload else 64
                if size >= 8 << 20:
                    yield zip(*rows)
                    rows, size = [], 0
            if rows:
                yield zip(*rows)

    return read


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """All records of the listed archives, one task per archive; revisits have no payload.

    Without ``with_payload`` the payloads are read and checked but not returned.
    """
    paths = archives.select("path").repartition(max(1, archives.count()), "path")
    return map_partitions(paths, _read(with_payload), _RECORDS)
