from __future__ import annotations

import random
import tracemalloc
from types import SimpleNamespace

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from slotscope.llm import mixing, packing
from tests.llm.conftest import ODD_TEXTS, prose


def plain_targets(sizes):
    """Share by weight again and again until no target is above twice its source's size."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(names)}
    full, rest = {}, 1.5 * sum(sizes.values())
    while True:
        free = [s for s in names if s not in full]
        share = {s: rest * weight[s] / sum(weight[x] for x in free) for s in free}
        over = [s for s in free if share[s] > 2 * sizes[s]]
        if not over:
            return full | share
        for s in over:
            full[s] = 2 * sizes[s]
            rest -= full[s]


@pytest.fixture(scope="module")
def sources(spark):
    rng = random.Random(1)
    rows = [(i, " ".join(["w"] * rng.randrange(1, 60)), rng.choice(["a"] * 9 + ["B", "c", "é", "zz", None])) for i in range(3000)]
    return spark.createDataFrame(rows + [(5000, None, "c"), (5001, "", "empty")], "doc_id long, text string, source string")


def test_mix_meets_targets(sources):
    out = mixing.assign_positions(sources, mixing.word_count("text")).collect()
    sizes, taken, target = {}, {}, {}
    for r in out:
        s = r.row.source
        sizes[s] = sizes.get(s, 0) + r["size"]
        taken[s] = taken.get(s, 0) + r.taken
        target[s] = r.target
        assert r.taken in (0, r["size"], 2 * r["size"]) and all(0 <= p <= 1 for p in r.positions)
    assert all(r.source_size == sizes[r.row.source] for r in out) and len(out) == 3002
    assert target == pytest.approx(plain_targets(sizes))
    assert all(abs(taken[s] - target[s]) <= 60 for s in sizes)


def test_ramps_move_sources(sources):
    mixed = mixing.mix_documents(sources)
    assert mixed.columns == sources.columns
    rows = [r.source for r in mixed.withColumn("at", F.monotonically_increasing_id()).orderBy("at").collect()]
    place = {s: sum(k for k, x in enumerate(rows) if x == s) / rows.count(s) / len(rows) for s in ("B", "c")}
    assert place["B"] > 0.5 > place["c"]


def test_mix_odd_rows(table):
    docs = table(list(enumerate(ODD_TEXTS)) + [(3, "a"), (3, "a"), (None, "b c")], source=None)
    out = mixing.assign_positions(docs, mixing.word_count("text")).collect()
    assert len(out) == 12 and len({r.target for r in out}) == 1
    assert mixing.mix_documents(table([])).count() == 0
    assert mixing.assign_positions(table([(1, None)]), mixing.word_count("text")).first().taken == 0


def test_pack_places_every_length_once():
    rng = random.Random(2)
    for _ in range(50):
        lengths = [rng.randrange(1, 101) for _ in range(rng.randrange(200))]
        bins = packing.pack(lengths, (20, 50, 100), 1)
        assert sorted(i for _, m in bins for i in m) == list(range(len(lengths)))
        for capacity, members in bins:
            filled = sum(lengths[i] for i in members)
            assert filled <= capacity and not any(filled <= c < capacity for c in (20, 50, 100))
    small = [rng.randrange(1, 26) for _ in range(400)]  # fills sequences to the brim
    assert sum(c for c, _ in packing.pack(small, (20, 50, 100), 1)) < 1.01 * sum(small) + 20


def test_packed_documents_read_back(table):
    docs = [(i, "\n".join(prose(i, 3 * i))) for i in range(60)] + [(900, " ".join(prose(7, 700)))]
    out = packing.pack_documents(table(docs), (50, 100, 200)).collect()
    found = {}
    for r in out:
        words = r.text.split()
        assert len(words) == r.n_words == sum(p.n_words for p in r.pieces) <= r.capacity
        for p in r.pieces:
            found.setdefault(p.doc_id, {})[p.first_word], words = words[:p.n_words], words[p.n_words:]
    assert {i: sum((w for _, w in sorted(x.items())), []) for i, x in found.items()} == {i: t.split() for i, t in docs if t}
    assert len({r.sequence_id for r in out}) == len(out)


def test_pack_odd_rows(table):
    rows = list(enumerate(ODD_TEXTS)) + [(3, "a"), (None, "b")]
    out = packing.pack_documents(table(rows)).collect()
    assert sorted(p.doc_id or -1 for r in out for p in r.pieces) == [-1, 3, 3, 4, 5, 6, 7, 8]
    assert packing.pack_documents(table([])).count() == 0


def test_packing_needs_little_more_memory_than_its_texts(monkeypatch):
    class Docs:
        """Stands for a table and keeps the function that Spark would run."""
        select = lambda self, *columns: self
        mapInArrow = lambda self, run, schema: run

    monkeypatch.setattr(packing, "TaskContext", SimpleNamespace(get=lambda: SimpleNamespace(partitionId=lambda: 0)))
    text = " ".join(prose(1, 2000))
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(1200)), "text": [text] * 1200})
    tracemalloc.start()
    words = sum(sum(out.column("n_words").to_pylist()) for out in packing.pack_documents(Docs())(iter([batch])))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert words == 1200 * 2000 and peak < 2 * 1200 * len(text)


def best_fit(lengths, capacity):
    """Plain best-fit from the longest piece on, for one permitted length."""
    bins = []
    for i in sorted(range(len(lengths)), key=lambda i: (-lengths[i], i)):
        fits = [b for b in bins if sum(lengths[j] for j in b) + lengths[i] <= capacity]
        if fits:
            max(fits, key=lambda b: sum(lengths[j] for j in b)).append(i)
        else:
            bins.append([i])
    return sorted(sum(lengths[j] for j in b) for b in bins)


def test_pack_is_best_fit():
    rng = random.Random(4)
    for _ in range(60):
        lengths = [rng.randrange(1, 101) for _ in range(rng.randrange(120))]
        assert sorted(sum(lengths[i] for i in m) for _, m in packing.pack(lengths, (100,), 1)) == best_fit(lengths, 100)


def test_written_order_survives(spark, table, tmp_path):
    sizes = [5, 900, 20, 300, 1, 700, 40, 8]  # rows per file; large files are read first
    docs = table([(i, " ".join(prose(i, 30))) for i in range(sum(sizes))]).coalesce(1)
    start = 0
    for k, n in enumerate(sizes):
        docs.where(f"doc_id >= {start} and doc_id < {start + n}").write.parquet(f"{tmp_path}/{k}")
        for f in (tmp_path / str(k)).glob("part-*.parquet"):
            (tmp_path / "all").mkdir(exist_ok=True)
            f.rename(tmp_path / "all" / f"part-{k + 99997:05d}-x.parquet")  # also where numbers grow longer
        start += n
    read = spark.read.parquet(f"{tmp_path}/all")
    assert [r.doc_id for r in packing.in_written_order(read).collect()] == list(range(start))
    assert packing.in_written_order(read).columns == read.columns
    firsts = [min(p.doc_id for p in r.pieces) for r in packing.pack_documents(packing.in_written_order(read), (64, 128)).collect()]
    assert sum(a > b for a, b in zip(firsts, firsts[1:])) == 0
    assert packing.in_written_order(docs.limit(3).checkpoint()).count() == 3
