"""Operators on small document tables against brute force and round trips."""

import os
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from wareloom.llm import language, licenses, mixture, packing, records, simhash, spot_signatures
from wareloom.llm.components import connected_components
from wareloom.llm.tokens import WordTokenizer, default_tokenizer_path

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size int, bucket string"
# Texts made up for these tests.
BASE = "the old mill by the river was sold to a young baker who wanted the water wheel to grind his own flour again"
LONG = " ".join(f"word{i % 977} and{i % 13}" for i in range(6000))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [
        BASE, BASE + " today", BASE, None, "", "   \n\t ", "one", "123 456 !!!", LONG, LONG + " end",
        "der alte mann und das meer sind nicht mit dem hund auf der brücke", "tab\there  two spaces\n\nlines <|endoftext|>",
    ]
    rows = [(i * 3, t, "de" if i == 10 else "en", None if i % 5 == 4 else f"s{i % 3}", 0, i, "x") for i, t in enumerate(texts)]
    rows.append(rows[0])
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def library_ids(text):
    ids = Tokenizer.from_file(default_tokenizer_path()).encode(text or "", add_special_tokens=False).ids
    return [*ids, 0]


def test_word_tokenizer_equals_library():
    fast = WordTokenizer(default_tokenizer_path(), remembered=8)
    for text in (BASE, LONG, "a  b", " x\n y ", "don't we'll 's", "é à 日本 a", "x.\nY, z!!", "<|endoftext|> a", "...", "\n\nx"):
        assert [*np.frombuffer(fast.encode(text), "<u4").tolist(), 0] == library_ids(text)


def test_fingerprint_matches_bitwise_majority(spark):
    words = BASE.split()
    shingles = spark.createDataFrame([(" ".join(words[i : i + 3]),) for i in range(len(words) - 2)], "s string")
    hashes = [row[0] % 2**64 for row in shingles.select(F.xxhash64("s")).collect()]
    expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    assert simhash.text_fingerprint(BASE.upper(), 3) == expected


def test_near_duplicate_groups_equal_brute_force(documents, spark):
    groups = simhash.near_duplicate_groups(documents).collect()
    assert len(groups) == 13
    prints = {row.doc_id: row.fingerprint % 2**64 for row in groups}
    expected = {}
    for start in sorted(prints):
        reached = [start] if start not in expected else []
        while reached:
            one = reached.pop()
            expected[one] = expected.get(one, start)
            reached += [x for x in prints if x not in expected and (prints[x] ^ prints[one]).bit_count() <= 3]
    assert {row.doc_id: row.component_id for row in groups} == expected
    kept = simhash.one_per_group(documents)
    assert kept.schema == documents.schema
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(expected.values()))


def test_one_text_of_each_group_stays_whatever_its_id(spark):
    other = "a quite different text about ships that leave the harbour at dawn to look for herring in the north"
    rows = [(7, BASE), (7, other), (7, other), (9, BASE), (None, BASE), (None, LONG), (None, LONG), (3, "alone")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = [tuple(row) for row in simhash.one_per_group(documents).collect()]
    assert sorted(kept, key=str) == sorted([(7, BASE), (7, other), (None, LONG), (3, "alone")], key=str)


def test_crowded_buckets_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "BUCKET_CHUNK", 3)
    values = [(1 << i) | (1 << (i + 1)) for i in range(0, 30)] + [-1, -2]
    nodes = spark.createDataFrame(list(enumerate(values)), "node long, fingerprint long")
    found = connected_components(simhash.close_pairs(nodes, 3)).collect()
    assert {row.node: row.component for row in found} == {i: 0 for i in range(30)} | {30: 30, 31: 30}


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {row.node: row.component for row in found} == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_packing_is_a_whole_round_trip(documents):
    limit = 512
    pieces = packing.pack_documents(documents, limit=limit).toPandas()
    texts = {row.doc_id: row.text for row in documents.collect()}
    for doc_id, own in pieces.drop_duplicates(["doc_id", "piece"]).groupby("doc_id"):
        ids = np.array(library_ids(texts[doc_id]), dtype="<u4")
        own = own.sort_values("piece")
        assert own.length.sum() == len(ids) and (own.length.iloc[1:] == limit).all()
        for row in own.itertuples():
            assert zlib.crc32(ids[row.start : row.start + row.length].tobytes()) == row.ids_crc32
    for _, packed in pieces.sort_values("offset").groupby("sequence_id"):
        ends = (packed.offset + packed.length).tolist()
        assert packed.offset.tolist() == [0, *ends[:-1]] and ends[-1] <= limit


def test_best_fit_fills_the_fullest_bin():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins.tolist() == [0, 1, 0, 1, 1]


def test_records_read_back_in_order(documents, spark, tmp_path):
    once = documents.dropDuplicates(["doc_id"])
    index = records.write_records(once, str(tmp_path / "out"), default_tokenizer_path())
    found = records.corpus_positions(records.read_records(index, str(tmp_path / "out")), index).orderBy("doc_id").collect()
    start = 0
    for row, source in zip(found, once.orderBy("doc_id").collect(), strict=True):
        ids = library_ids(source.text)
        assert (row.doc_id, row.start, row.n_tokens) == (source.doc_id, start, len(ids))
        assert row.ids_crc32 == zlib.crc32(np.array(ids, dtype="<u4").tobytes())
        start += len(ids)


def test_records_without_doc_id_come_first(spark, tmp_path):
    texts = [f"{BASE} {i}" for i in range(40)]
    rows = [(None if i < 30 else i - 35, text) for i, text in enumerate(texts)]
    index = records.write_records(
        spark.createDataFrame(rows, "doc_id long, text string"), str(tmp_path / "out"), default_tokenizer_path()
    )
    read = records.read_records(index, str(tmp_path / "out"))
    found = records.corpus_positions(read, index).orderBy("start").collect()
    assert [row.doc_id for row in found] == [None] * 30 + list(range(-5, 5))
    assert [row.start for row in found] == [sum(row.n_tokens for row in found[:i]) for i in range(40)]
    expected = [zlib.crc32(np.array(library_ids(text), dtype="<u4").tobytes()) for text in texts]
    assert sorted(row.ids_crc32 for row in found) == sorted(expected)


def test_damaged_record_is_refused():
    record = bytearray(records.frame(b"some data"))
    assert records.unframe(bytes(record)) == b"some data"
    record[14] ^= 1
    with pytest.raises(ValueError, match="damaged"):
        records.unframe(bytes(record))


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (1 + i % 7), None if i % 10 == 9 else f"s{i % 3}") for i in range(3000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = mixture.document_sizes(documents)
    plan = mixture.sampling_plan(sizes)
    mixed = mixture.with_copies(sizes, plan).groupBy("source").agg(
        F.first("target").alias("target"), F.sum(F.col("size") * F.col("copies")).alias("taken"), F.max("copies").alias("most")
    ).collect()
    assert sum(row.target for row in mixed) == pytest.approx(sum(1 + i % 7 for i in range(3000)))
    assert all(abs(row.taken - row.target) <= 7 and row.most <= 3 for row in mixed)


def test_mixture_takes_the_lowest_ranks_of_unequal_chances(spark):
    rows = [(i, "w " * (1 + i % 40), f"s{i % 2}") for i in range(2000)]
    sizes = mixture.document_sizes(spark.createDataFrame(rows, "doc_id long, text string, source string"))
    plan = mixture.sampling_plan(sizes, weights=(1, 3))
    mixed = mixture.with_copies(sizes, plan)
    chances = plan.select(F.col("source").alias("s"), F.col("class").alias("c"), "whole", "chance")
    drawn = mixed.join(chances, (F.col("source") == F.col("s")) & (F.col("class") == F.col("c"))).withColumn(
        "rank", mixture._rank(F.col("doc_id"), F.col("chance"), 0)
    ).collect()
    for source in ("s0", "s1"):
        own = sorted((r for r in drawn if r.source == source and r.chance > 0), key=lambda r: r.rank)
        assert len({r.chance for r in own}) > 3
        more = [r.copies - r.whole for r in own]
        assert set(more) == {0, 1} and more == sorted(more, reverse=True)
        target = own[0].target
        assert abs(sum(r.copies * r.size for r in drawn if r.source == source) - target) <= 40
        copies = {long: np.mean([r.copies for r in drawn if r.source == source and (r.size > 30) == long]) for long in (True, False)}
        assert copies[True] > copies[False]


def test_targets_are_capped_and_reshared(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), ("c", 500), (None, 0)], "source string, size long")
    targets = {row.source: row.target for row in mixture.source_targets(sizes).collect()}
    assert targets == pytest.approx({"a": 30.0, "b": 300.0, "c": 280.0, None: 0.0})


def test_mixture_repeats_whole_rows(documents):
    mixed = mixture.mix_documents(documents)
    assert mixed.schema.names == documents.schema.names
    assert {row.doc_id for row in mixed.collect()} <= {row.doc_id for row in documents.collect()}


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES[2][1]
    texts = [
        "x Under the MIT-License, under the mit license", notice.upper() + " filler" * 300, "filler " * 300 + notice,
        "the license of the source is in use", None, "", "This work is licensed under the GNU General Public License, version 2",
    ]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(row)[1:] for row in licenses.scan_licenses(rows).orderBy("doc_id").collect()]
    assert found[0] == (9, 2, 1, 5, "mit", "mit", 1.0)
    assert [f[5] for f in found] == ["mit", "bsd", "bsd", "", "", "", "gpl"]
    assert found[4] == (0, 0, None, None, "", "", 0.0)


def test_license_notices_side_by_side(spark):
    gpl, by, by_nc = (licenses.NOTICES[i][1] for i in (4, 5, 6))
    gap = " filler" * 23
    texts = [
        f"{gpl} {by}", f"{by} {by_nc}", by_nc, f"{by_nc} {by_nc}", f"{by} {by}",
        *(f"{'filler ' * n}{by}{gap[: 7 * (n % 24)]} {by_nc}" for n in range(20, 44)),
    ]
    rows = spark.createDataFrame([*enumerate(texts), (0, licenses.NOTICES[2][1])], "doc_id long, text string")
    found = [row.labels for row in licenses.scan_licenses(rows).dropDuplicates(["doc_id"]).orderBy("doc_id").collect()]
    assert found[:5] == ["bsd,cc-by,gpl", "cc-by,cc-by-nc", "cc-by-nc", "cc-by-nc", "cc-by"]
    assert set(found[5:]) == {"cc-by,cc-by-nc"}


def test_spot_signatures_equal_brute_force_pairs(spark):
    texts = [BASE, BASE + " today", BASE.upper(), LONG, None, "", "lonely", BASE.replace("river", "lake")]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    prints = spot_signatures.document_fingerprints(rows)
    by_id = {row.doc_id: row for row in prints.collect()}
    assert by_id[0].fingerprint == by_id[2].fingerprint != by_id[7].fingerprint
    assert by_id[4].signatures == by_id[5].signatures == [] and len(by_id[6].signatures) == 1
    sets = {row.fingerprint: set(row.signatures) for row in by_id.values() if row.signatures}
    for at_least in (0.3, 0.8):
        expected = {(a, b) for a in sets for b in sets if a < b and len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= at_least}
        assert {(row.a, row.b) for row in spot_signatures.alike_fingerprints(prints, at_least).collect()} == expected


def test_language_on_held_out_documents(spark, data_root):
    documents = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    guessed = language.predict_languages(documents, language.fit_language_model(documents))
    held_out = guessed.join(documents.select("doc_id", "lang"), "doc_id").where(language.held_out(F.col("doc_id")))
    assert held_out.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97


def test_language_of_odd_texts(documents, empty):
    model = language.fit_language_model(documents)
    found = {row.doc_id: row.lang_pred for row in language.predict_languages(documents, model).collect()}
    assert [found[i * 3] for i in (3, 4, 5, 7)] == ["und"] * 4
    assert {row.doc_id for row in language.recognised_documents(documents).collect()} == set(found) - {9, 12, 15, 21}
    untrained = language.fit_language_model(empty)
    assert language.predict_languages(documents, untrained).where("lang_pred != 'und'").count() == 0


def test_pipeline_on_odd_and_empty_tables(spark, documents, empty, tmp_path):
    for name, table in (("odd", documents), ("none", empty)):
        table.write.parquet(str(tmp_path / name / "documents.parquet"))
        packed = corpus_pipeline.run(spark, str(tmp_path / name))
        assert (packed.count() > 0) == (name == "odd")


def test_operators_accept_empty_tables(empty, tmp_path):
    assert simhash.near_duplicate_groups(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
    assert spot_signatures.document_fingerprints(empty).count() == 0
    index = records.write_records(empty, str(tmp_path / "none"), default_tokenizer_path())
    assert records.read_records(index, str(tmp_path / "none")).count() == 0
