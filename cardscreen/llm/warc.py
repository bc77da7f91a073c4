"""WARC archives compressed with Zstandard: one frame per record, a dictionary up front.

An archive is a row (path, content), as Spark's ``binaryFile`` source gives it, so
archives can lie in any store that Spark reads. The dictionary stands in a leading
skippable frame; every record is a frame of its own and can be read by itself.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardscreen.shipping import ship

DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
DICTIONARY_BYTES = 32_768
#: Payload after which a new archive begins; a longer record has one to itself.
ARCHIVE_BYTES = 32_000_000
#: Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 1000

RECORDS = ("path string, position long, record_id string, record_type string, url string, "
           "refers_to string, payload_bytes long, payload_digest string, payload binary")


def with_revisits(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """record_id (long), url, payload, digest, and ``refers_to`` where the payload is a repeat.

    Of equal payloads of at least ``least_bytes`` the one with the largest id is
    stored; the others refer to it. Rows that repeat that id are all stored.
    """
    rows = pages.withColumn("digest", F.sha1("payload"))
    stored = (rows.filter(F.length("payload") >= least_bytes).groupBy("digest")
              .agg(F.max("record_id").alias("stored_id"), F.count("*").alias("copies"))
              .filter("copies > 1").drop("copies"))
    return (rows.join(stored, "digest", "left")
            .withColumn("refers_to", F.when(F.col("record_id") < F.col("stored_id"), F.col("stored_id")))
            .select("record_id", "url", "payload", "digest", "refers_to"))


def _record(record_id: int, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    target = "".join(c if " " < c < "\x7f" else "".join(f"%{b:02X}" for b in c.encode()) for c in url or "")
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    revisit = refers_to is not None
    block = http.encode() + (b"" if revisit else payload)
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<urn:page:{record_id}>",
        "WARC-Target-URI": target,
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    return head.encode() + block + b"\r\n\r\n"


def pack_archive(records: list[bytes]) -> bytes:
    """The records as frames behind a dictionary trained on them, if they suffice for one."""
    import zstandard

    samples = [r[:16_384] for r in records[:: len(records) // 500 + 1]]
    try:
        words = zstandard.train_dictionary(DICTIONARY_BYTES, samples)
    except zstandard.ZstdError:  # too few or too small
        words = None
    out = []
    if words is not None:
        packed = zstandard.ZstdCompressor().compress(words.as_bytes())
        out += [DICTIONARY_MAGIC, len(packed).to_bytes(4, "little"), packed]
    compress = zstandard.ZstdCompressor(level=3, dict_data=words, write_checksum=True).compress
    return b"".join(out + [compress(r) for r in records])


def write_archives(records: DataFrame, archive_bytes: int = ARCHIVE_BYTES) -> DataFrame:
    """Archives (path, content) of the rows of ``with_revisits``; each is of bounded size."""
    ship(records.sparkSession)

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, made, held, size = TaskContext.get().partitionId(), 0, [], 0

        def archive() -> pd.DataFrame:
            return pd.DataFrame({"path": [f"pages-{part:06d}-{made:04d}.warc.zst"],
                                 "content": [pack_archive(held)]})

        for batch in batches:
            for row in batch.itertuples(index=False):
                refers_to = None if pd.isna(row.refers_to) else int(row.refers_to)
                held.append(_record(row.record_id, row.url, bytes(row.payload), row.digest, refers_to))
                size += len(held[-1])
                if size >= archive_bytes:
                    yield archive()
                    made, held, size = made + 1, [], 0
        if held:
            yield archive()

    return records.mapInPandas(write, "path string, content binary")


def frames(content: bytes) -> Iterator[tuple[int, bytes]]:
    """(position, data) of every frame, decoded one at a time."""
    import zstandard

    at, words = 0, None
    if content[:4] == DICTIONARY_MAGIC:
        at = 8 + int.from_bytes(content[4:8], "little")
        raw = content[8:at]
        words = zstandard.ZstdCompressionDict(
            zstandard.ZstdDecompressor().decompress(raw) if raw[:4] == FRAME_MAGIC else raw)
    decompressor = zstandard.ZstdDecompressor(dict_data=words)
    while at < len(content):
        begun, frame, data = at, decompressor.decompressobj(), []
        while not frame.eof:
            chunk = content[at:at + 65_536]
            if not chunk:
                raise ValueError(f"the frame at byte {begun} is cut short")
            data.append(frame.decompress(chunk))
            at += len(chunk)
        at -= len(frame.unused_data)
        yield begun, b"".join(data)


def _headers(lines: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in lines.decode().split("\r\n")[1:])
    return {k.strip().lower(): v.strip() for k, _, v in pairs}


def parse_record(data: bytes) -> dict:
    """A record's fields and payload; ValueError if its headers, lengths or digest don't hold."""
    head, found, rest = data.partition(b"\r\n\r\n")
    if not found or not head.startswith(b"WARC/1."):
        raise ValueError("no WARC header")
    fields = _headers(head)
    if missing := {"warc-type", "warc-record-id", "content-length"} - fields.keys():
        raise ValueError(f"missing fields: {sorted(missing)}")
    length = int(fields["content-length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ValueError(f"the block has {len(rest) - 4} bytes, the header says {length}")
    http, _, payload = rest[:length].partition(b"\r\n\r\n")
    full = int(_headers(http).get("content-length", len(payload)))
    digest = base64.b32decode(fields.get("warc-payload-digest", "sha1:")[5:]).hex()
    if fields["warc-type"] == "response":
        if len(payload) != full:
            raise ValueError(f"the payload has {len(payload)} bytes, its header says {full}")
        if digest != hashlib.sha1(payload).hexdigest():
            raise ValueError("the payload does not have its digest")
    return {"record_id": fields["warc-record-id"].strip("<>"), "record_type": fields["warc-type"],
            "url": fields.get("warc-target-uri"),
            "refers_to": fields["warc-refers-to"].strip("<>") if "warc-refers-to" in fields else None,
            "payload_bytes": full, "payload_digest": digest, "payload": payload}


def read_archives(archives: DataFrame) -> DataFrame:
    """Every record of the archives (path, content), checked; a broken one fails the read."""
    ship(archives.sparkSession)
    names = [f.split()[0] for f in RECORDS.split(", ")]

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                rows, size = [], 0
                for position, data in frames(bytes(content)):
                    try:
                        rows.append({"path": path, "position": position} | parse_record(data))
                    except ValueError as e:
                        raise ValueError(f"{path}, byte {position}: {e}") from e
                    size += len(data)
                    if size > 8_000_000:
                        yield pd.DataFrame(rows, columns=names)
                        rows, size = [], 0
                if rows:
                    yield pd.DataFrame(rows, columns=names)

    return archives.select("path", "content").mapInPandas(read, RECORDS)
