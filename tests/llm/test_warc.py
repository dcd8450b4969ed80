"""Archives of any version are read whole, or not at all."""

from __future__ import annotations

import gzip

import pytest

from thermocast.llm.warc import read_records


def archive(path, version, blocks, extra=b""):
    with gzip.open(path, "wb") as f:
        for i, block in enumerate(blocks):
            f.write(f"WARC/{version}\r\nWARC-Type: metadata\r\nWARC-Record-ID: <{version}-{i}>\r\n"
                    f"Content-Length: {len(block)}\r\n\r\n".encode() + block + extra + b"\r\n\r\n")


def test_records_of_every_version_are_read(spark, scratch_dir):
    blocks = [b"one", b"", b"holds \r\n\r\nWARC/1.0\r\nWARC-Type: metadata\r\n\r\n inside", b"ends\r\n", b"last"]
    for version in ("1.0", "1.1"):
        archive(f"{scratch_dir}/{version}.warc.gz", version, blocks)
    got = {r["record_id"]: r["fields"] for r in read_records(spark, scratch_dir).collect()}
    assert got == {f"<{v}-{i}>": b.decode() for v in ("1.0", "1.1") for i, b in enumerate(blocks)}


def test_records_across_read_buffers_are_kept(spark, scratch_dir):
    head = len("WARC/1.1\r\nWARC-Type: metadata\r\nWARC-Record-ID: <1.1-0>\r\nContent-Length: 65000\r\n\r\n\r\n\r\n")
    archive(f"{scratch_dir}/long.warc.gz", "1.1", [b"x" * (65537 - head - 2) + b"\r\n"] * 9)  # each ends a byte later
    assert read_records(spark, scratch_dir).count() == 9


def test_more_than_declared_is_an_error(spark, scratch_dir):
    archive(f"{scratch_dir}/damaged.warc.gz", "1.0", [b"one", b"two"], extra=b"undeclared")  # made up for the test
    with pytest.raises(Exception, match="more than a record declares"):
        read_records(spark, scratch_dir).collect()
