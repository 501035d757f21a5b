"""Each operation against a plain computation on small rows, odd ones included."""

import hashlib
import os
import random
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from saleslake.llm import licenses, packing, passages, privacy, simhash, sketches, toxicity
from saleslake.llm.components import connected_components
from saleslake.llm.storage import Scratch
from saleslake.llm.token_counts import count_tokens
from saleslake.llm.word_table import encode_and_decode

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, n_chars long, spans string, others int, toxic string, bits string"


def sentence(seed, n):
    r = random.Random(seed)
    return " ".join("".join(r.choices("abcdeéß", k=r.randint(2, 9))) for _ in range(n))


# Made-up texts and personal data.
LONG = sentence(1, 400)
PASSAGE = sentence(2, 70)
TEXTS = {
    1: LONG,
    2: LONG,
    3: LONG.replace(" ", "  ", 3) + " tail",
    4: "",
    5: None,
    6: "Write to ann@example.com or +1 (555) 123-4567. Card 4111 1111 1111 1111, host 10.0.0.255 not 10.0.0.256.",
    7: sentence(3, 60) + " " + PASSAGE + " " + sentence(4, 60),
    8: sentence(5, 90) + "\n" + PASSAGE + ". " + sentence(6, 20),
    9: "Under the MIT License; see the  Apache License, Version 2.0. License MIT.",
    10: "<|endoftext|> it's \t 12 \n\n 日本 \x85 ok  ",
    11: "x" * 20_000,
}


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, len(t or ""), "own", i, None, "b") for i, t in TEXTS.items()]
    return spark.createDataFrame(rows + [rows[3]], SCHEMA).repartition(3).cache()


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_fingerprint_is_the_majority_of_shingle_hashes():
    for text in ("a b c d e f a b c d", "One TWO", "É é x"):
        words = text.encode().lower().split()
        parts = [b" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))]
        hashes = [xxhash.xxh64_intdigest(p, 42) for p in parts]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert simhash.fingerprint(text) == expected


def test_fingerprints_within_four_bits_always_share_a_key():
    r = np.random.default_rng(3)
    a = r.integers(0, 2**63, 3000, dtype=np.int64)
    b = a.copy()
    for i in range(len(b)):
        for bit in r.choice(63, r.integers(0, 5), replace=False):
            b[i] ^= np.int64(1) << np.int64(bit)
    table = simhash.golay_neighbours()
    stored, probing = set(zip(*(x.tolist() for x in simhash.candidate_keys(a, table, False)))), simhash.candidate_keys(b, table, True)
    assert {row for row in zip(*(x.tolist() for x in probing)) if row in stored} and {r for r, _ in stored & set(zip(*(x.tolist() for x in probing)))} == set(range(3000))


def test_keys_of_fingerprints_are_not_broadcast(spark, scratch):
    spark.range(100).select((F.col("id") * 3).alias("bits")).write.parquet(f"{scratch}/classes")
    links = simhash.near_fingerprints(spark.read.parquet(f"{scratch}/classes"))
    assert "Broadcast" not in links._jdf.queryExecution().executedPlan().toString()
    near = {(a * 3, b * 3) for a in range(100) for b in range(100) if a != b and (a * 3 ^ b * 3).bit_count() <= 4}
    assert {tuple(r) for r in links.collect()} == near


def test_links_are_not_broadcast(spark, docs):
    plans = []

    class Watched(Scratch):
        def save(self, df, name):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            return super().save(df, name)

    links = spark.createDataFrame([(1, 2), (2, 3), (3, 4), (7, 9)], "a long, b long")
    roots = connected_components(links, Watched(spark, "watched"))
    assert {tuple(r) for r in roots.collect()} == {(1, 1), (2, 1), (3, 1), (4, 1), (7, 7), (9, 7)}
    plans.append(simhash.near_duplicates(docs)._jdf.queryExecution().executedPlan().toString())
    assert any("SortMergeJoin" in p for p in plans) and not any("Broadcast" in p for p in plans)


def test_near_duplicate_components(docs):
    found = by_id(simhash.near_duplicates(docs))
    prints = {i: simhash.fingerprint(t) for i, t in TEXTS.items()}
    reach = {i: {i} for i in TEXTS}
    for _ in TEXTS:
        reach = {i: s | {k for j in s for k in TEXTS if (prints[j] ^ prints[k]).bit_count() <= 4} for i, s in reach.items()}
    assert {i: r["component_id"] for i, r in found.items()} == {i: min(s) for i, s in reach.items()}
    assert {i: int(r["fingerprint"], 16) for i, r in found.items()} == prints
    kept = simhash.keep_one_of_each(docs)
    assert kept.columns == docs.columns and {1} == {r["doc_id"] for r in kept.collect()} & {1, 2, 3}


def test_tokens_counts_packing_and_round_trip(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in TEXTS.items()}
    counts = by_id(count_tokens(docs, VOCABULARY))
    assert {i: (r["n_tokens"], r["n_bytes"], r["over_limit"]) for i, r in counts.items()} == {
        i: (len(x), len((TEXTS[i] or "").encode()), len(x) > 1024) for i, x in ids.items()
    }
    coded = by_id(encode_and_decode(docs, VOCABULARY))
    assert {i: r["ids_sha256"] for i, r in coded.items()} == {i: hashlib.sha256(",".join(map(str, x)).encode()).hexdigest() for i, x in ids.items()}
    plain = by_id(encode_and_decode(docs, VOCABULARY, digests=False))
    assert {i: r["decoded"] for i, r in plain.items()} == {i: t or "" for i, t in TEXTS.items()}

    once = docs.dropDuplicates(["doc_id"])
    sequences, pieces = {}, {}
    for r in packing.pack(once, VOCABULARY, capacity=100, with_ids=True).collect():
        own = np.frombuffer(r["ids"], "<u4").tolist()
        assert own == [*ids[r["doc_id"]], 0][r["start"] : r["start"] + r["length"]] and r["ids_crc32"] == zlib.crc32(r["ids"])
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        pieces.setdefault(r["doc_id"], []).append((r["start"], r["length"]))
    for parts, most in [(p, 100) for p in sequences.values()] + [(p, 10**6) for p in pieces.values()]:
        ends = [0]
        for at, n in sorted(parts):
            assert at == ends[-1]
            ends.append(at + n)
        assert ends[-1] <= most
    assert {i: sum(n for _, n in p) for i, p in pieces.items()} == {i: len(x) + 1 for i, x in ids.items()}


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.array(random.Random(5).choices(range(1, 101), k=300))
    bins, offsets = packing.first_fit_decreasing(lengths, 100)
    used = []
    for i in np.argsort(-lengths, kind="stable"):
        at = next((b for b, n in enumerate(used) if n + lengths[i] <= 100), len(used))
        used += [0] * (at == len(used))
        assert (bins[i], offsets[i]) == (at, used[at])
        used[at] += lengths[i]


def test_repeated_passages_are_found_and_cut(docs):
    found = passages.repeated_passages(docs.where("doc_id > 3")).collect()
    assert [(r["doc_id"], r["source_doc_id"]) for r in found] == [(8, 7)]
    assert found[0]["start_word"] <= 92 and found[0]["end_word"] >= 158
    left = by_id(passages.without_repeats(docs.where("doc_id > 3")))
    assert PASSAGE in left[7]["text"] and PASSAGE[60:300] not in left[8]["text"]
    assert left[8]["text"].startswith(sentence(5, 90)[:500]) and left[8]["text"].endswith(sentence(6, 20)[-40:])
    assert all(left[i]["text"] == TEXTS[i] and left[i]["spans"] == "own" for i in TEXTS if i > 3 and i != 8)


def test_exact_repeats_are_found_beside_an_earlier_variant(spark):
    # Made-up texts: of each three, the first has the passage with two words changed, the others have it exactly.
    rows = []
    for i in range(0, 120, 3):
        passage = sentence(1000 + i, 50).split()
        variant = [*passage[:15], "changed", *passage[16:32], "changed", *passage[33:]]
        for k, own in enumerate((variant, passage, passage)):
            rows.append((i + k, f"{sentence(2000 + i + k, 40)} {' '.join(own)} {sentence(3000 + i + k, 40)}"))
    found = passages.repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    exact = {(r["doc_id"], r["source_doc_id"]) for r in found if r["start_word"] <= 40 and r["end_word"] >= 90}
    assert exact >= {(i + 2, i + 1) for i in range(0, 120, 3)}


def test_personal_data_spans_and_masking(docs):
    found = by_id(privacy.personal_data(docs))
    text = TEXTS[6]
    assert [(privacy.KINDS[s["kind"]], text[s["start"] : s["stop"]]) for s in found[6]["spans"]] == [
        ("email", "ann@example.com"), ("phone", "+1 (555) 123-4567"), ("card", "4111 1111 1111 1111"), ("ip", "10.0.0.255"),
    ]
    assert all(not r["spans"] for i, r in found.items() if i != 6)
    masked = by_id(privacy.without_personal_data(docs))
    assert masked[6]["text"] == "Write to [EMAIL] or [PHONE]. Card [CARD], host [IP] not 10.0.0.256." and masked[6]["n_chars"] == len(masked[6]["text"])
    assert all(masked[i]["text"] == t for i, t in TEXTS.items() if i != 6)


def test_a_name_that_stands_only_with_an_entity_is_masked(spark):
    # Made-up person and address.
    rows = [(i, f"{sentence(i, 20)} Zebulon {sentence(i + 50, 9)} ann@example.com {sentence(i + 90, 20)}") for i in range(5)]
    rows += [(i, sentence(i, 30) + " common words") for i in range(10, 400)]
    masked = by_id(privacy.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all("[TERM]" in masked[i]["text"] and "Zebulon" not in masked[i]["text"] for i in range(5))
    assert all(masked[i]["text"] == t for i, t in rows[5:])


def test_names_in_a_signature_and_in_copied_documents_are_masked(spark):
    # Made-up people and addresses: one signature under different texts, and three texts with many copies.
    rows = [(i, f"{sentence(i, 30)} Yours sincerely from all of us, Zebulon ann@example.com, office of the second floor, room nine {sentence(i + 50, 9)}") for i in range(5)]
    rows += [(100 + i, f"{sentence(500 + i % 3, 20)} Quillon {sentence(600 + i % 3, 9)} bob@example.com {sentence(700 + i % 3, 20)}") for i in range(300)]
    rows += [(i, sentence(i, 30)) for i in range(1000, 1400)]
    masked = by_id(privacy.without_personal_data(spark.createDataFrame(rows, "doc_id long, text string")))
    assert all("Zebulon" not in masked[i]["text"] for i in range(5))
    assert all("Quillon" not in masked[i]["text"] for i in range(100, 400))


def test_likeness_of_versions(docs):
    once = docs.dropDuplicates(["doc_id"])
    found = by_id(sketches.compare_versions(once))
    order = sorted(TEXTS)
    parts = lambda t: set(re.findall(r"(?s)[^.!?\n]{1,64}[.!?\n]*|[.!?\n]+", t))
    likeness = lambda a, b: 1.0 if not a | b else 1 - len(a ^ b) / (len(a) + len(b))
    for i, following in zip(order, order[1:] + order[:1]):
        text, after = TEXTS[i] or "", TEXTS[following] or ""
        half = len(text) // 2
        edited = text[: len(text) - half] + after[:half]
        assert found[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        assert found[i]["near_edited"] == pytest.approx(likeness(parts(text), parts(edited)))
        assert found[i]["near_next"] == pytest.approx(likeness(parts(text), parts(after)))
    assert found[1]["fingerprint"] == found[2]["fingerprint"] != found[3]["fingerprint"]


def test_licence_phrases(docs):
    found = by_id(licenses.scan(docs))
    row = found[9]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"], row["base_labels"]) == (13, 2, 2, 6, "apache,mit")
    assert all(r["n_base"] == 0 and r["first_word"] is None and r["labels"] == "" for i, r in found.items() if i != 9)


def test_toxicity_on_held_out_rows(spark, docs):
    # Made-up insults stand for toxic language.
    rows = [(i, sentence(i, 40) + (" zorgbat " if i % 4 == 0 else " ") + sentence(i + 999, 5)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(300)] + [(1, None), (None, 1), (9999, 1)], "doc_id long, toxic int")
    classifier = toxicity.fit(table, labels)
    assert [classifier.score(t) >= 0.7 for _, t in rows[300:]] == [i % 4 == 0 for i, _ in rows[300:]]
    assert toxicity.without_toxic(table, labels).count() == 300
    assert toxicity.score(docs, classifier).count() == docs.count()
    empty = toxicity.fit(docs, labels.where("false"))
    assert 0 <= empty.score(None) <= 1


def test_empty_tables(spark, docs):
    none = docs.where("false")
    for operation in (
        simhash.near_duplicates, simhash.keep_one_of_each, passages.repeated_passages, passages.without_repeats, privacy.personal_data,
        privacy.without_personal_data, sketches.compare_versions, licenses.scan,
    ):
        assert operation(none).count() == 0
    for operation in (count_tokens, packing.pack, encode_and_decode):
        assert operation(none, VOCABULARY).count() == 0
