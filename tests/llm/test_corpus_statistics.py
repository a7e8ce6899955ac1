"""Phrase counts, token alignment and the shingle join against brute force."""

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from wareloom.llm import collocations, shingle_join, token_alignment

SCHEMA = "doc_id long, text string, lang string, size int, node string, count long"
# Words of texts made up for these tests.
WORDS = "the old mill by river was sold to a young baker who wanted water wheel grind his own flour again".split()


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)

    def prose(length: int) -> str:
        return " ".join(draw.choice(WORDS) + draw.choice(["", "", "", ",", ".", "\n"]) for _ in range(length))

    found: list[str | None] = [None, "", " \n\t ", "One", "one", "two words", "<|endoftext|> x", "é à 日本 ▁ a", "a  b", "tab\there"]
    passage = " ".join(f"copied{i} text" for i in range(30))
    for _ in range(25):
        base = prose(draw.randint(20, 90))
        found += [base, base, base.upper()]
        for _ in range(draw.randint(0, 3)):
            words = base.split()
            words[draw.randrange(len(words))] = "edited"
            found.append(" ".join(words))
    found += [f"{prose(12)}. {passage}! {prose(10)}" for _ in range(14)]
    chain = prose(120).split()
    for i in range(12):
        chain[i * 9] = f"link{i}"
        found.append(" ".join(chain))
    return found


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i * 2, text, None if i % 7 == 0 else "en", i, "x", 1) for i, text in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[20]], SCHEMA).repartition(5)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def brute_force_phrases(rows):
    counts = {}
    for row in rows:
        own = counts.setdefault(row.lang or "und", Counter())
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", re.sub("[A-Z]", lambda x: x[0].lower(), row.text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            for length in (1, 2, 3):
                own.update(tuple(words[i : i + length]) for i in range(len(words) - length + 1))
    for lang, own in counts.items():
        total = sum(c for run, c in own.items() if len(run) == 1)
        frequent = {run: c for run, c in own.items() if len(run) > 1 and c >= 10}
        found = []
        for run, a in frequent.items():
            if len(run) == 2 and any(run in (x[:2], x[1:]) and 100 * c >= 50 * a for x, c in frequent.items() if len(x) == 3):
                continue
            score, _, left, right = min(
                (1000000 * a * a // (own[run[:k]] * own[run[k:]]), k, own[run[:k]], own[run[k:]]) for k in range(1, len(run))
            )
            found.append((-score, -a, " ".join(run).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found), start=1):
            yield lang, rank, phrase.decode(), -a, left, right, total, -score


def test_phrases_equal_brute_force(documents, monkeypatch):
    monkeypatch.setattr(collocations, "TEXT_BYTES_PER_BUCKET", 4000)
    found = [tuple(row)[:8] for row in collocations.best_phrases(documents, limit=10**6).collect()]
    expected = list(brute_force_phrases(documents.collect()))
    assert len(expected) > 100
    assert sorted(found) == sorted(expected)


def test_fixed_wording_is_one_path(documents):
    rows = {row.phrase: row for row in collocations.best_phrases(documents).where("lang = 'en'").collect()}
    assert rows["copied3 text copied4"].passage_words == 60
    assert "copied3 text" not in rows


def test_scores_beyond_64_bits_are_exact(spark):
    big = 3_000_000_000
    rows = [("en", "a", None, None, big + 7), ("en", "b", None, None, big + 1), ("en", "a", "b", None, big)]
    graph = spark.createDataFrame(rows, "lang string, w1 string, w2 string, w3 string, count long")
    assert collocations.scored_phrases(graph).first().score == 1000000 * big * big // ((big + 7) * (big + 1))


def test_alignment_equals_brute_force(documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "TOKENS_AT_ONCE", 300)
    paths = token_alignment.default_vocabularies()
    first, second = Tokenizer.from_file(paths[0]), sentencepiece.SentencePieceProcessor(model_file=paths[1])
    first.encode_special_tokens = True
    a_bytes, b_bytes = token_alignment.ByteTokens(paths[0]).bytes, token_alignment.PieceTokens(paths[1]).bytes
    rows, links, names = documents.collect(), [], []
    for row in rows:
        a = first.encode(" " + row.text, add_special_tokens=False).ids if row.text else []
        b = second.encode(row.text) if row.text else []
        if row.text and not b"".join(a_bytes[x] for x in a) == b"".join(b_bytes[x] for x in b) == b" " + row.text.encode():
            a, b = [], []
        spans = [np.cumsum([0, *(len(known[x]) for x in ids)]).tolist() for known, ids in ((a_bytes, a), (b_bytes, b))]
        links.append([
            (x, y) for i, x in enumerate(a) for j, y in enumerate(b)
            if spans[0][i] < spans[1][j + 1] and spans[1][j] < spans[0][i + 1]
        ])
        cuts = sorted(set(spans[0][1:]) & set(spans[1][1:]))
        groups = [
            "|".join(",".join(str(x) for x, end in zip(ids, ends[1:], strict=True) if low < end <= high) for ids, ends in zip((a, b), spans, strict=True))
            for low, high in zip([0, *cuts], cuts, strict=False)
        ]
        names.append((row.doc_id, len(a), len(b), len(cuts), hashlib.sha256(";".join(groups).encode()).hexdigest() if a else ""))
    counts = Counter(pair for own in links for pair in set(own))
    highest = Counter()
    for (x, _), count in counts.items():
        highest[x] = max(highest[x], count)
    expected = sorted(
        (doc_id, n_a, n_b, groups, len(own), sum(counts[p] == highest[p[0]] for p in own), sum(counts[p] for p in own), name)
        for (doc_id, n_a, n_b, groups, name), own in zip(names, links, strict=True)
    )
    assert sorted(map(tuple, token_alignment.align_tokens(documents).collect())) == expected
    monkeypatch.setattr(token_alignment, "PAIRS_PER_PASS", 100)
    assert sorted(map(tuple, token_alignment.align_tokens(documents).collect())) == expected


def test_aligning_holds_no_tokenizers(monkeypatch):
    monkeypatch.setattr(token_alignment, "_workers", {})
    lengths = token_alignment.token_lengths(token_alignment.default_vocabularies())
    assert token_alignment._workers
    assert list(token_alignment.aligned_batches(iter([]), lengths)) == []
    assert not token_alignment._workers


def test_perfect_hash_is_minimal_and_knows_its_keys():
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 40, 5000))
    table = token_alignment.PairTable.of(keys)
    assert sorted(table.places(keys)) == list(range(len(keys)))
    with pytest.raises(KeyError):
        table.places(np.array([keys[0] + 1, 1 << 41]))


def brute_force_groups(rows):
    sets = []
    for row in rows:
        words = re.sub("[A-Z]", lambda x: x[0].lower(), row.text or "").split()
        sets.append({" ".join(words[i : i + 5]) for i in range(max(len(words) - 4, 1))} if words else set())
    group = list(range(len(rows)))
    for i, one in enumerate(sets):
        for j in range(i):
            if one and sets[j] and 100 * len(one & sets[j]) >= 80 * len(one | sets[j]) and group[i] != group[j]:
                old, new = group[i], group[j]
                group = [new if x == old else x for x in group]
    least = {g: min(row.doc_id for row, own in zip(rows, group, strict=True) if own == g) for g in group}
    return sorted((row.doc_id, len(own), least[g]) for row, own, g in zip(rows, sets, group, strict=True))


@pytest.mark.parametrize("crowded", [1, 8])
def test_shingle_groups_equal_brute_force(documents, crowded, monkeypatch):
    monkeypatch.setattr(shingle_join, "CROWDED", crowded)
    found = sorted(map(tuple, shingle_join.alike_groups(documents).collect()))
    expected = brute_force_groups(documents.collect())
    assert len({row[2] for row in expected}) < len(expected) - 30
    assert found == expected


def test_longer_prefixes_are_chosen_where_shingles_are_common():
    rare, common = np.ones(100, dtype=int), np.full(100, 5000)
    assert shingle_join.chosen_prefix(rare, 80)[1] > 1
    mixed = np.concatenate([rare[:21], common[:79]])
    assert shingle_join.chosen_prefix(mixed, 80) == (21, 1)
    for counts in (rare, common, mixed):
        length, matches = shingle_join.chosen_prefix(counts, 80)
        assert length == 100 - 80 + matches


def test_sketches_never_differ_in_more_bits_than_sets_in_shingles():
    draw = np.random.default_rng(5)
    for size, changed in ((1, 0), (1, 1), (40, 3), (300, 60), (5000, 900)):
        one = np.unique(draw.integers(0, 2**64, size, dtype=np.uint64))
        other = np.unique(np.concatenate([one[changed:], draw.integers(0, 2**64, changed, dtype=np.uint64)]))
        bits = np.bitwise_count((shingle_join.parity_sketch(one) ^ shingle_join.parity_sketch(other)).view(np.uint64))
        assert bits.sum() <= len(np.setxor1d(one, other))


def test_texts_without_doc_id_or_with_a_shared_one(spark):
    base = " ".join(WORDS)
    rows = [(None, base), (5, base), (5, "something else"), (None, "alone"), (7, "something else")]
    found = shingle_join.alike_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(((row.doc_id or 0, row.component_id) for row in found), key=str) == sorted(
        [(0, 5), (5, 5), (5, 5), (0, None), (7, 5)], key=str
    )


def test_empty_tables(empty):
    assert collocations.best_phrases(empty).count() == 0
    assert token_alignment.align_tokens(empty).count() == 0
    assert shingle_join.alike_groups(empty).count() == 0
