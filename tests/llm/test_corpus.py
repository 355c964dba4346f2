"""Operators that compare, mix or sum up documents of the whole corpus."""

import itertools
import uuid

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from faregate.llm import close_vectors, mixing, repeated_passages, simhash, token_totals, warc_fixity
from faregate.llm.components import connected_components, smallest_reachable


def test_components_of_a_long_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(0, 40)] + [(100, i) for i in range(101, 160)] + [(7, 7), (None, 3)]
    got = dict(connected_components(spark.createDataFrame(links, "a long, b long")).collect())
    assert got == {i: 0 for i in range(1, 41)} | {i: 100 for i in range(101, 160)}


@pytest.mark.parametrize("longest_list", [50_000, 3])
def test_fingerprint_links_equal_comparing_all(spark, longest_list):
    rng = np.random.default_rng(8)
    prints = set(rng.integers(0, 1 << 63, 60).tolist())
    for p in list(prints):
        for _ in range(4):
            prints.add(p := p ^ sum(1 << int(b) for b in rng.choice(63, rng.integers(1, 7), replace=False)))
    prints = sorted(prints)
    a, b = zip(*[(i, j) for i, j in itertools.combinations(range(len(prints)), 2) if (prints[i] ^ prints[j]).bit_count() <= 4])
    wanted = smallest_reachable(len(prints), np.array(a), np.array(b))
    links = simhash.link_fingerprints(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, longest_list).collect()
    at = {p: i for i, p in enumerate(prints)}
    got = smallest_reachable(len(prints), np.array([at[r.a] for r in links]), np.array([at[r.b] for r in links]))
    assert np.array_equal(got, wanted)


def test_parts_that_allow_differing_bits_find_all_pairs(spark, monkeypatch):
    wide = [(list(range(0, 22)), 1), (list(range(22, 43)), 0), (list(range(43, 64)), 1)]
    monkeypatch.setattr(simhash, "plan_parts", lambda *_: wide)
    test_fingerprint_links_equal_comparing_all(spark, 50_000)


def test_every_allotment_finds_all_pairs():
    together = np.outer(np.linspace(0.2, 0.8, 64), np.linspace(0.2, 0.8, 64)) * 1000
    np.fill_diagonal(together, np.linspace(0.2, 0.8, 64) * 1000)
    for scale in (1, 1e4, 1e7):
        parts = simhash.plan_parts(int(1000 * scale), together * scale, 4)
        assert sum(t + 1 for _, t in parts) == 4 + 1  # five differing bits are needed to escape every part


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    group = {r.doc_id: r.component_id for r in rows}
    assert len(rows) == odd_docs.count()
    assert group[1] == group[2] == 1 and group[3] == group[4] == group[5] == 3
    assert simhash.near_duplicates(no_docs).count() == 0
    kept = simhash.keep_one_of_each_group(odd_docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == odd_docs.columns and len(ids) == len(set(ids)) and {1, 3} <= set(ids) and not {2, 4, 5} & set(ids)


def test_one_of_each_group_stays_when_ids_repeat_or_are_missing(spark):
    rng = np.random.default_rng(9)
    a, b, c = (" ".join(f"w{i}" for i in rng.integers(0, 10**6, 400)) for _ in range(3))
    rows = [(1, a), (1, a.upper()), (1, a + " "), (None, b), (None, b + " "), (None, b + "\n"), (1, c)]
    kept = simhash.keep_one_of_each_group(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    groups = [(r.doc_id, r.text.strip().lower()) for r in kept]
    assert len(groups) == len(set(groups)) and set(groups) >= {(1, a), (None, b), (1, c)}


def test_repeated_passages_leave_the_first(spark, odd_docs, no_docs):
    shared = "A long road leads over the hills. It ends at the sea. Nobody walks it in the winter months. "
    docs = spark.createDataFrame(
        [(1, "Own words here. " + shared + "More own words."), (2, shared + "Different end of this one."), (3, "Of. The. And. Of. The. And."), (4, None)],
        "doc_id int, text string")
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(docs, "doc_id").collect()}
    assert got[1].n_removed == 0 and got[1].clean_text == docs.first().text
    assert got[2].clean_text == "Different end of this one." and got[2].removed == [0, 1, 2]
    assert got[3].n_removed == 0 and got[4].clean_text is None
    assert repeated_passages.remove_repeated_passages(odd_docs, "doc_id").count() == odd_docs.count()
    assert repeated_passages.remove_repeated_passages(no_docs, "doc_id").count() == 0


def test_sentences_cover_the_text():
    for text in ("", " ", "One. Two!\n\nThree" + " word" * 50 + ".", "no end", "x\n" * 5):
        assert "".join(text[a:b] for a, b in repeated_passages.sentences(text)[0]) == text


def left_of_second(spark, first, second):
    docs = spark.createDataFrame([(1, first), (2, second)], "doc_id int, text string")
    got = {r.doc_id: r.clean_text for r in repeated_passages.remove_repeated_passages(docs, "doc_id").collect()}
    assert got[1] == first
    return got[2]


def test_repeated_short_lines_and_unspaced_text_are_found(spark):
    rng = np.random.default_rng(6)
    menu = "".join(f"{a} with {b}\n" for a, b in rng.permutation([f"dish{i}" for i in range(40)]).reshape(20, 2))
    assert left_of_second(spark, "Monday\n" + menu, menu + "Closed on Sunday\n") == "Closed on Sunday\n"
    signs = ["".join(map(chr, rng.integers(0x4E00, 0x9000, n))) for n in (300, 40, 50)]  # random characters, not real text
    left = left_of_second(spark, signs[1] + signs[0], signs[2] + signs[0])
    assert left.startswith(signs[2]) and len(left) < 50 + 20
    verse = "".join(signs[0][i:i + 7] + "\n" for i in range(0, 140, 7))
    assert left_of_second(spark, verse, verse + signs[1]) == signs[1]
    data = "".join(rng.choice(list("0123456789abcdef"), 900))
    assert len(left_of_second(spark, data, "Data: " + data)) < 30


def test_repeated_passages_are_found_wherever_they_start(spark):
    rng = np.random.default_rng(7)
    words = [f"w{i}" for i in rng.permutation(1000)]
    passage = " ".join(words[:80])
    for before in range(1, 13):
        left = left_of_second(spark, passage, " ".join(words[100:100 + before]) + " " + passage)
        assert left.startswith(" ".join(words[100:100 + before])) and len(left.split()) < before + 20


@pytest.mark.parametrize("block_rows", [4096, 40])
def test_close_vectors_against_comparing_all(spark, block_rows):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(120, 24))
    vectors = [c + rng.normal(size=24) * 0.1 for c in centres for _ in range(2)] + [centres[0] + rng.normal(size=24) * 0.03 for _ in range(150)]
    rows = [(i, [float(x) for x in v]) for i, v in enumerate(vectors)]
    rows += [(900, None), (901, [0.0] * 24), (902, [None] + [1.0] * 23), (903, [float("nan")] * 24), (904, [])]
    got = {r.vec_id: r for r in close_vectors.group_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), block_rows=block_rows).collect()}
    units = np.stack(vectors) / np.linalg.norm(vectors, axis=1)[:, None]
    near = units @ units.T >= close_vectors.MIN_COSINE
    np.fill_diagonal(near, False)
    assert len(got) == len(rows)
    found = sum(got[i].n_links for i in range(len(vectors)))
    assert 0.9 * near.sum() <= found <= near.sum() and all(got[i].n_links <= near[i].sum() for i in range(len(vectors)))
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(900, 905))


def test_mix_meets_targets(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(i, "w " * (i % 37 + 1), f"s{i % 5}") for i in range(600)], "doc_id long, text string, source string")
    rows = mixing.plan_mix(docs, "doc_id", "source").collect()
    assert sum(r["size"] for r in rows) * 1.5 == pytest.approx(sum({r.source: r.target for r in rows}.values()))
    for source in {r.source for r in rows}:
        mine = [r for r in rows if r.source == source]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 0.5 and mine[0].target <= 2 * mine[0].source_size
    assert all(r.taken <= 2 * r["size"] and all(0 <= t < 1 for t in r.positions) for r in rows)
    assert mixing.plan_mix(docs, "doc_id", "source").exceptAll(spark.createDataFrame(rows)).count() == 0
    assert mixing.plan_mix(odd_docs, "doc_id").count() == odd_docs.count() and mixing.plan_mix(no_docs, "doc_id").count() == 0


def test_schedules_set_when_a_source_is_used(spark):
    docs = spark.createDataFrame([(i, "one two", "a") for i in range(2000)], "doc_id long, text string, source string")
    falling = (((0.0, 3.0), (1.0, 1.0)),)
    times = [t for r in mixing.plan_mix(docs, "doc_id", schedules=falling, share=1.0).collect() for t in r.positions]
    assert len(times) == 2000 and np.mean(np.array(times) < 0.5) == pytest.approx(2.5 / 4, abs=0.01)


def test_committing_a_batch_twice_changes_nothing(spark, odd_docs, scratch):
    rollup = f"file://{scratch}/{uuid.uuid4().hex}"
    assert token_totals.totals(spark, rollup).count() == 0
    every = odd_docs.withColumn("lang", F.lit("en")).withColumn("sign", F.lit(1))
    assert token_totals.commit_batch(spark, rollup, "one", every)
    before = sorted(token_totals.totals(spark, rollup).collect(), key=str)
    assert not token_totals.commit_batch(spark, rollup, "one", every)
    assert sorted(token_totals.totals(spark, rollup).collect(), key=str) == before and sum(r.documents for r in before) == odd_docs.count()
    assert token_totals.commit_batch(spark, rollup, "two", every.withColumn("sign", F.lit(-1)))
    assert token_totals.totals(spark, rollup).count() == 0


def test_audit_finds_exactly_the_damaged_records(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", "page " * 900 + str(i)) for i in range(400)] + [(None, None, None)], "page_id long, url string, html string")
    original = warc_fixity.lay_out(pages, files=3)
    hurt = pages.withColumn("html", F.when(F.col("page_id").isin(5, 77, 301), F.regexp_replace("html", "^p", "q")).otherwise(F.col("html")))
    found = warc_fixity.damaged_records(original, warc_fixity.lay_out(hurt, files=3)).collect()
    assert sorted(r.id for r in found) == [5, 77, 301] and {r.fault for r in found} == {"changed"}
    assert warc_fixity.damaged_records(original, original).count() == 0
    lost = warc_fixity.damaged_records(original, original.where("NOT id <=> 9")).collect()
    assert [(r.id, r.fault) for r in lost] == [(9, "missing")]
    assert warc_fixity.damaged_records(warc_fixity.lay_out(pages.limit(0)), warc_fixity.lay_out(pages.limit(0))).count() == 0


def test_audit_locates_lost_added_and_shortened_records(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", "page " * 900 + str(i)) for i in range(400)] + [(None, None, None)] * 2, "page_id long, url string, html string")
    copy = pages.where("NOT page_id <=> 9").withColumn("html", F.expr("if(page_id = 20, left(html, 50), html)")).unionByName(
        spark.createDataFrame([(900, "http://host/900", "new"), (30, "http://host/30", "again")], pages.schema))
    found = warc_fixity.damaged_records(warc_fixity.lay_out(pages, files=2), warc_fixity.lay_out(copy, files=2)).collect()
    assert sorted((r.id, r.fault) for r in found) == [(9, "missing"), (20, "changed"), (30, "unexpected"), (900, "unexpected")]


def test_audit_finds_records_in_another_order(spark):
    pages = spark.createDataFrame([(i, f"http://host/{i}", "page " * 9000 + str(i)) for i in range(60)], "page_id long, url string, html string")
    original = warc_fixity.lay_out(pages, files=1)
    rows = sorted(original.collect(), key=lambda r: r.offset)
    assert rows[-1].offset > 5 * warc_fixity.RANGE_BYTES
    for k in (20, 0, len(rows) - 2):  # neighbours change places; all records are about as long
        swapped = [*rows[:k], rows[k + 1], rows[k], *rows[k + 2:]]
        copy = spark.createDataFrame([(r.file, 50_000 * i, r.length, r.id, r.sha256) for i, r in enumerate(swapped)], original.schema)
        assert {(r.id, r.fault) for r in warc_fixity.damaged_records(original, copy).collect()} == {(rows[k].id, "moved"), (rows[k + 1].id, "moved")}
    for k in range(0, len(rows), 7):  # also the first records of ranges
        found = warc_fixity.damaged_records(original, original.where(F.col("id") != rows[k].id)).collect()
        assert [(r.id, r.fault) for r in found] == [(rows[k].id, "missing")]


def test_pipeline_runs_on_the_small_tables(spark, small_dir):
    result = corpus_pipeline.run(spark, small_dir)
    assert result.count() > 0 and result.where("NOT decoded_equal").count() == 0


def test_repeated_passages_equal_comparing_all_runs(spark):
    """Random texts of few sentences, so that many runs repeat, within a text and across texts."""
    rng = np.random.default_rng(12)
    said = [" ".join(f"w{int(k)}" for k in rng.integers(0, 50, 6)) + "." for _ in range(12)]
    rows = [(int(i), " ".join(rng.choice(said, int(rng.integers(0, 14))))) for i in rng.permutation(60)]
    got = {r.doc_id: r for r in repeated_passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id int, text string"), "doc_id").collect()}
    seen = set()
    for doc_id, text in sorted(rows):
        parts, gone = text.replace(". ", ".|").split("|") if text else [], set()
        for i in range(len(parts) - 2):
            run = tuple(parts[i:i + 3])
            gone |= set(range(i, i + 3)) if run in seen else set()
            seen.add(run)
        assert got[doc_id].removed == sorted(gone) and got[doc_id].clean_text.split() == " ".join(p for i, p in enumerate(parts) if i not in gone).split()
