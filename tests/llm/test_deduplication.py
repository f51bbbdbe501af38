"""Exact copies, near copies and repeated passages against plain Python over small tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from itertools import combinations

from pyspark.sql import functions as F

from corpus_pipeline import drop_near_copies
from tests.llm.conftest import made_up_rows
from vacancylake.llm.exact_dedup import exact_copies, without_copies
from vacancylake.llm.near_dedup import _across_groups, near_duplicates, one_of_each_group, shingle_sets
from vacancylake.llm.repeated_passages import LENGTH, _cut, _measure, without_repeats


def normal(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


def test_exact_copies_match_a_count_by_text(docs, no_docs):
    sizes = Counter(normal(row[1]) for row in made_up_rows())
    least: dict = {}
    for doc_id, text, *_ in made_up_rows():
        if doc_id is not None:
            least[normal(text)] = min(doc_id, least.get(normal(text), doc_id))
    want = Counter((r[0], least[normal(r[1])], sizes[normal(r[1])], r[0] == least[normal(r[1])], hashlib.sha256(normal(r[1]).encode()).hexdigest()) for r in made_up_rows())
    assert Counter(map(tuple, exact_copies(docs).collect())) == want
    assert exact_copies(no_docs).count() == 0


def test_one_row_of_each_text_stays_as_it_was(docs, no_docs):
    docs = docs.withColumns({"__digest": docs["doc_id"], "__keep": docs["lang"]})
    kept = without_copies(docs)
    assert kept.columns == docs.columns
    assert all(r["__digest"] == r.doc_id and r["__keep"] == r.lang for r in kept.collect())
    rows = kept.collect()
    assert len(rows) == len({normal(r[1]) for r in made_up_rows()}) == len({normal(r.text) for r in rows})
    assert without_copies(no_docs).count() == 0


def test_near_groups_match_all_pairs(docs, no_docs):
    rows = [r for r in made_up_rows() if r[0] is not None]
    sets = {}
    for doc_id, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets[doc_id] = {tuple(words)} if len(words) == 1 else set(zip(words, words[1:]))
    group = {doc_id: doc_id for doc_id in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                both = len(sets[a] & sets[b])
                if both and 100 * both >= 80 * len(sets[a] | sets[b]) and group[a] < group[b]:
                    group[b], changed = group[a], True
    found = near_duplicates(docs.where("doc_id is not null"))
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in found.collect()} == {(d, len(sets[d]), group[d], group[d] == d) for d in sets}
    kept = one_of_each_group(docs.where("doc_id is not null"))
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == set(group.values())
    assert near_duplicates(no_docs).count() == 0


def test_documents_that_share_pairs_but_not_longer_runs_stay(spark):
    # Made-up texts: the second differs in 5 of 100 words, the third in its last word.
    words = [f"w{i}" for i in range(100)]
    texts = [words, [f"x{i}" if i % 20 == 10 else word for i, word in enumerate(words)], [*words[:-1], "end"], ["a", "b"], ["a", "b", "c"]]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id bigint, text string")
    assert {r.doc_id for r in one_of_each_group(docs, words=2).collect()} == {0, 3, 4}
    assert {r.doc_id for r in drop_near_copies(spark, docs, "").collect()} == {0, 1, 3, 4}


def test_texts_alike_but_not_near_copies_are_not_paired(spark):
    # Made-up texts: 80 variants of one text, each with 4 to 12 of its 150 words replaced.
    draw = random.Random(2)
    texts = []
    for i in range(80):
        changed = set(draw.sample(range(150), draw.randint(4, 12)))
        texts.append([f"x{i}-{j}" if j in changed else f"w{j}" for j in range(150)])
    sets = [set(zip(text, text[1:])) for text in texts]
    near = {(a, b) for a, b in combinations(range(80), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id bigint, text string")
    one_list = shingle_sets(docs, 2).select("doc_id", "n", "parities", F.lit(0).alias("list"), F.col("doc_id").alias("root"), F.lit(-1).alias("main"))
    found = {(r.a, r.b) for r in _across_groups(one_list).collect()}
    assert near and near <= found
    assert len(found) < 80 * 79 / 2 / 4


def test_repeated_bytes_match_a_count_of_all_strings(docs, no_docs):
    texts = [(r[0], (r[1] or "").encode()) for r in made_up_rows()]
    starts = Counter(text[i : i + LENGTH] for _, text in texts for i in range(len(text) - LENGTH + 1))
    want = Counter()
    for doc_id, text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - LENGTH + 1):
            if starts[text[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        kept = bytes(byte for byte, out in zip(text, gone) if not out)
        want[doc_id, len(text), sum(gone), len(re.findall(b"\1+", bytes(gone))), hashlib.sha256(kept).hexdigest()] += 1
    found = _cut(docs.select("doc_id", "text"), _measure).select("doc_id", "__rest.*")
    assert Counter(map(tuple, found.collect())) == want
    assert without_repeats(no_docs).count() == 0
    rest = without_repeats(docs)
    assert rest.columns == docs.columns and all(r["__starts"] is None or r["__starts"] == r.doc_id or r.doc_id is None for r in rest.collect())
