"""Mixing and web archives.  All rows and archives are made up for the tests."""

import gzip
import json
import zipfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents
from wardstats.llm import archive_packages, mixing


def test_weights_meet_all_targets(spark):
    docs = documents(spark, [(i, "a b c " * (1 + i % 5)) for i in range(3000)] + [(None, None)])
    docs = docs.withColumn("source", F.when(F.col("doc_id") % 3 > 0, "big").otherwise("small")).withColumn(
        "lang", F.when(F.col("doc_id") % 4 > 0, "en"))
    targets = {"source": {"big": 0.5, "small": 0.5}, "lang": {"en": 0.4, mixing.MISSING: 0.6}}
    mixed = mixing.mix_sources(docs, {"source": F.col("source"), "lang": F.col("lang")}, targets).cache()
    total = mixed.agg(F.sum(F.col("n_tokens") * F.col("weight"))).first()[0]
    for name, shares in targets.items():
        for row in mixed.groupBy(name).agg(F.sum(F.col("n_tokens") * F.col("weight")).alias("w")).collect():
            assert row.w / total == pytest.approx(shares[row[name]], abs=1e-6)
    sampled = mixing.sample_mixture(docs, {"source": F.col("source"), "lang": F.col("lang")}, targets)
    assert sampled.columns == docs.columns and sampled.count() == mixed.where("sampled").count()
    empty = docs.where("false")
    assert mixing.mix_sources(empty, {"source": F.col("source")}).count() == 0


@pytest.mark.parametrize("in_memory", [mixing.LOCAL_CELLS, 0])
def test_small_sources_have_weights_of_their_own(spark, monkeypatch, in_memory):
    monkeypatch.setattr(mixing, "LOCAL_CELLS", in_memory)
    tokens = {"large": 100_000, "small": 150, "tiny": 1}
    docs = documents(spark, [(i, "a " * n) for i, n in enumerate(tokens.values())]).withColumn(
        "source", F.element_at(F.array(*map(F.lit, tokens)), F.col("doc_id").cast("int") + 1))
    mixed = mixing.mix_sources(docs, {"source": F.col("source")}).collect()
    weights = {r.source: r.weight for r in mixed}
    assert weights["tiny"] / weights["small"] == pytest.approx(150 ** 0.3)
    assert sum(r.n_tokens * r.probability for r in mixed) == pytest.approx(0.6 * sum(tokens.values()))


def test_both_ways_of_raking_agree(spark):
    cells = [(f"a{i % 7}", f"b{i % 5}", 1 + i * i % 97) for i in range(35)]
    aims = {"value0": lambda v: 1 + int(v[1]), "value1": lambda v: 9 - int(v[1])}
    total = sum(c[2] for c in cells)
    goal = lambda name, v: aims[name](v) * total / sum(aims[name](x) for x in {c[int(name[5])] for c in cells})
    table = spark.createDataFrame([(a, b, n, goal("value0", a), goal("value1", b)) for a, b, n in cells],
                                  "value0 string, value1 string, tokens long, goal0 double, goal1 double")
    raked = {(r.value0, r.value1): r.weight for r in mixing.rake_table(table, ["goal0", "goal1"]).collect()}
    places = np.array([(int(a[1]), int(b[1])) for a, b, _ in cells])
    shares = [np.array([goal(f"value{i}", f"x{v}") / total for v in range(n)]) for i, n in enumerate((7, 5))]
    first, second = mixing.rake(places, np.array([c[2] for c in cells], dtype=float), shares)
    assert raked == pytest.approx({(a, b): first[i] * second[j] for (a, b, _), (i, j) in zip(cells, places)})


def package(path, pages, index_name="i.cdxj", compress=gzip.compress):
    """A ZIP64 package of records, the last one a revisit of the first."""
    data, index = b"", []
    archive = "a.warc.gz" if compress is gzip.compress else "a.warc"
    for i, body in enumerate([*pages, None]):
        kind = "revisit" if body is None else "response"
        content = b"HTTP/1.1 200 OK\r\n\r\n" + (body or b"")
        head = f"WARC/1.1\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{i}>\r\n"
        if body is None:
            head += f"WARC-Refers-To: <urn:0>\r\nWARC-Payload-Digest: sha1:{archive_packages.payload_digest(pages[0])}\r\n"
        head += f"Content-Type: application/http\r\nContent-Length: {len(content)}\r\n\r\n"
        record = compress(head.encode() + content + b"\r\n\r\n")
        index.append(f"x 1 {len(record)} {len(data)} {archive}" if ".cdx." in index_name else
                     "x 1 " + json.dumps({"filename": archive, "offset": len(data), "length": len(record)}))
        data += record
    with zipfile.ZipFile(path, "w") as out:
        with out.open(f"archive/{archive}", "w", force_zip64=True) as member:
            member.write(data)
        if ".cdx." in index_name:
            index.insert(0, " CDX N b S V g")
        if index_name:
            lines = "\n".join(index).encode()
            out.writestr(f"indexes/{index_name}", gzip.compress(lines) if index_name.endswith(".gz") else lines)


def test_records_are_read_from_packages(spark, tmp_path):
    pages = [b"first", b"", "日本\r\n\r\nbody".encode()]
    package(tmp_path / "one.wacz", pages)
    package(tmp_path / "two.wacz", [b"only"])
    found = archive_packages.read_records(spark, str(tmp_path))
    assert sorted(bytes(r.payload) for r in found.where("record_type = 'response'").collect()) == sorted(
        [*pages, b"only"])
    one = archive_packages.resolve_revisits(found.where(F.col("package").endswith("one.wacz")))
    assert {(r.record_id, r.payload_bytes) for r in one.collect()} == {
        ("<urn:0>", 5), ("<urn:1>", 0), ("<urn:2>", len(pages[2])), ("<urn:3>", 5)}


@pytest.mark.parametrize("index_name", ["i.cdxj", "i.cdxj.gz", "i.cdx.gz", ""])
@pytest.mark.parametrize("compress", [gzip.compress, bytes])
def test_every_kind_of_index_and_none_find_all_records(tmp_path, monkeypatch, index_name, compress):
    monkeypatch.setattr(archive_packages, "SCAN_BYTES", 300)  # so that records span several reads
    pages = [b"first", b"", bytes(range(256)) * 9]
    package(tmp_path / "p.wacz", pages, index_name, compress)
    with archive_packages.open_file(str(tmp_path / "p.wacz")) as file:
        found = []
        for start, size in archive_packages.record_ranges(file):
            file.seek(start)
            found.append(archive_packages.parse_record(file.read(size))["payload"])
    assert found == [*pages, b""]


def test_cut_archives_are_refused(tmp_path):
    whole = gzip.compress(b"WARC/1.1\r\nContent-Length: 4\r\n\r\nbody\r\n\r\n")
    with zipfile.ZipFile(tmp_path / "cut.wacz", "w") as out:
        out.writestr("archive/a.warc.gz", whole + whole[:-9])
    with archive_packages.open_file(str(tmp_path / "cut.wacz")) as file, pytest.raises(ValueError):
        archive_packages.record_ranges(file)


def test_damaged_packages_are_refused(tmp_path):
    (tmp_path / "bad.wacz").write_bytes(b"no archive")
    with archive_packages.open_file(str(tmp_path / "bad.wacz")) as file, pytest.raises(ValueError):
        archive_packages.members(file)
