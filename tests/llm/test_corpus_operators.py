"""Corpus operators against brute-force versions and exact round trips, on small built tables."""

from __future__ import annotations

import itertools
import os
import random
import re
import tracemalloc
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from ecomlens.llm import (jaccard_join, jobs, licenses, line_rules, mixing, packing, personal_data, quality_model, sharding,
                          syncmers, web_archives)

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, row string, k1 string, number int"


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeioulmnrst") for _ in range(rng.randint(2, 8))) for _ in range(n))


def edited(text: str, every: int) -> str:
    return " ".join("x" + w if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


def table(spark, rows):
    """Documents with extra columns whose names the operators use inside."""
    return spark.createDataFrame([(i, t, "en", s, None, "r", "k", 1) for i, t, s in rows], SCHEMA)


@pytest.fixture(scope="module")
def rows():
    base, long = prose(1, 300), prose(2, 6000)
    texts = [base, base, edited(base, 150), edited(base, 100), edited(base, 30), base.upper(), prose(3, 80), "", None, " \n\t ", "one", "one",
             "two words", long, edited(long, 900), "é" * 50_000, prose(4, 12), prose(4, 12) + " more"]
    out = [(i, t, ("a", "b", None)[i % 3]) for i, t in enumerate(texts)]
    return [*out, out[0], (None, "a row without a number", "a"), (None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return table(spark, rows)


@pytest.fixture(scope="module")
def empty(spark):
    return table(spark, [])


def shingles(text, n):
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i:i + n]) for i in range(len(w) - n + 1)} if len(w) >= n else ({tuple(w)} if w else set())


@pytest.mark.parametrize("words,percent", [(3, 90), (5, 80), (2, 50)])
def test_near_duplicates_match_all_pairs(docs, rows, words, percent):
    sets = {i: shingles(t, words) for i, t, _ in rows if i is not None}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            both = len(sets[a] & sets[b])
            if both and 100 * both >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    found = [r for r in jaccard_join.near_duplicates(docs, words, percent).collect()]
    assert len(found) == len(rows)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found if r.doc_id is not None} == {i: (len(sets[i]), group[i]) for i in sets}


def test_large_groups_are_cut_into_tiles_without_losing_links(spark, monkeypatch):
    monkeypatch.setattr(jaccard_join, "TILE_SHINGLES", 2000)
    words = prose(5, 200).split(" ")
    docs = table(spark, [(i, " ".join([*words[:i], f"changed{i}", *words[i + 1:]]), "a") for i in range(40)])
    assert {r.component_id for r in jaccard_join.near_duplicates(docs, 3, 90).collect()} == {0}


def test_sets_of_different_size_link_at_low_thresholds(spark):
    words = prose(16, 230).split(" ")
    docs = table(spark, [(n, " ".join(words[:n]), "a") for n in (102, 201, 90, 180, 44)])
    got = {r.doc_id: r.component_id for r in jaccard_join.near_duplicates(docs, 3, 50).collect()}
    assert got == {102: 90, 201: 90, 90: 90, 180: 90, 44: 44}


def test_sets_with_a_possible_partner_match_all_pairs():
    rng = np.random.default_rng(4)
    for n in (2, 40, 300):
        centres = rng.integers(0, 6, (5, 128))
        points = np.maximum(centres[rng.integers(0, 5, n)] + rng.integers(-1, 2, (n, 128)) * (rng.random((n, 1)) < 0.6), 0).astype(np.int32)
        points[rng.random(n) < 0.2] = rng.integers(0, 6, 128)
        points = points[np.argsort(points.sum(1), kind="stable")]
        both, sizes = np.minimum(points[:, None], points[None]).sum(2), points.sum(1)
        fits = 100 * both >= 80 * (sizes[:, None] + sizes - both)
        np.fill_diagonal(fits, False)
        assert jaccard_join.CountTree(points, 80).paired().tolist() == fits.any(1).tolist()


def test_similar_sets_share_enough_keys():
    rng = np.random.default_rng(5)
    for percent, size in itertools.product((50, 80, 90), (12, 30, 212, 290, 1920, 2400)):
        for _ in range(30):
            replaced = size * (100 - percent) // (100 + percent)
            a = rng.integers(0, 1 << 63, size + replaced, dtype=np.uint64)
            keys, least = zip(*(jaccard_join.block_keys(np.sort(s), percent) for s in (a[:size], a[replaced:])))
            assert len(np.intersect1d(*keys)) >= max(least)


def test_sets_with_nothing_in_common_share_no_key():
    rng = np.random.default_rng(6)
    keys = [jaccard_join.block_keys(rng.integers(0, 1 << 63, size, dtype=np.uint64), 80)[0] for size in (290, 350, 2400) for _ in range(200)]
    assert len(np.unique(np.concatenate(keys))) == sum(map(len, keys))


def test_repeated_rows_and_rows_without_words(spark):
    docs = table(spark, [(1, prose(80, 60), "a")] * 3 + [(2, "", "a")] * 2 + [(3, None, "a")] + [(i, prose(81 + i, 60), "a") for i in range(4, 30)])
    kept = [r.doc_id for r in jaccard_join.without_near_duplicates(docs).collect()]
    assert sorted(kept) == [1, 2, 2, 3, *range(4, 30)]


def test_one_document_of_each_group_stays(docs, empty):
    kept = jaccard_join.without_near_duplicates(docs)
    ids = [r.doc_id for r in kept.collect()]
    assert kept.columns == docs.columns
    assert ids.count(0) == 1 and not {1, 5, 11} & set(ids) and {6, 7, 8, 9, 10, 12, 13} <= set(ids)
    assert jaccard_join.without_near_duplicates(empty).count() == 0


def test_packed_ids_are_those_of_the_tokenizer(docs, rows, empty):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    whole = Tokenizer.from_file(path)
    found = packing.pack_documents(docs, path).collect()
    pieces: dict = {}
    for r in sorted(found, key=lambda r: r.start):
        assert r.length == len(r.ids) // 4 <= 4096
        pieces.setdefault(r.doc_id, []).append(r)
    for i, text, _ in rows[1:-3]:
        ids = whole.encode(text or "", add_special_tokens=False).ids + [2]
        assert np.frombuffer(b"".join(r.ids for r in pieces[i]), "<u4").tolist() == ids
    sequences: dict = {}
    for r in sorted(found, key=lambda r: r.offset):
        assert r.offset == sequences.get(r.sequence_id, 0) and r.offset + r.length <= 4096
        sequences[r.sequence_id] = r.offset + r.length
    assert packing.pack_documents(empty, path).count() == 0


def test_sequences_are_nearly_full(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, [(i, "the " * (i * 97 % 900), "a") for i in range(1000)]).coalesce(1)
    found = packing.pack_documents(docs, path).toPandas()
    assert found.length.sum() / (4096 * found.sequence_id.nunique()) > 0.97


def test_words_with_odd_characters_keep_their_ids():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    own = packing.WordTokenizer(path)
    texts = ["It's, we'RE... done.,", "J̌ Å É.", "<|endoftext|> x", "a\x01b", "ΑΣ ΟΔΟΣ.", "tab\tnew line\xa0x", "3.14, 2,5.", ""]
    assert own.encode(texts) == [own._whole(t) for t in texts]


def test_tokenizer_forgets_words_but_not_their_ids(monkeypatch):
    monkeypatch.setattr(packing, "REMEMBERED_WORDS", 500)
    texts = [prose(seed, 300) for seed in (1, 2, 3, 1)]
    tokenizer = packing.WordTokenizer(jobs.vocabulary())
    for text in texts:
        ids = tokenizer.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokenizer.encode([text])[0], "<u4").tolist() == ids
        assert len(tokenizer.known) <= 500


def test_packing_keeps_every_limit(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    docs = table(spark, [(i, "the " * (i % 50 + 1), "a") for i in range(300)]).withColumn("prompt_tokens", F.col("doc_id") % 20)
    found = packing.pack_documents(docs, path, max_tokens=128, max_segments=3, max_loss_tokens=60).toPandas()
    loss = found.length - (found.doc_id % 20 - found.start).clip(lower=0).clip(upper=found.length)
    sums = found.assign(loss=loss).groupby("sequence_id").agg(tokens=("length", "sum"), segments=("length", "size"), loss=("loss", "sum"))
    assert (sums.max() <= [128, 3, 60]).all() and found.length.sum() == sum(i % 50 + 2 for i in range(300))


def test_fingerprints_tell_shared_text(spark):
    a, b = prose(7, 800), prose(8, 800)
    half = a[:len(a) // 2] + b[len(a) // 2:]
    rows = spark.createDataFrame([(1, a, a), (2, a, half), (3, a, b), (4, "", None), (5, "short", "short"), (6, "short", "other"), (7, a, "added words " + a), (7, a, a)],
                                 "doc_id long, x string, y string")
    found = syncmers.with_fingerprints(rows, "x", ["y"])
    assert found.columns == ["doc_id", "x", "y", "near_y"] and syncmers.with_fingerprints(rows.limit(0), "x", ["y"]).count() == 0
    got = [r.near_y for r in found.collect()]
    assert got[0] == got[3] == got[4] == got[7] == 1 and 0.3 < got[1] < 0.7 and got[2] < 0.1 and got[5] == 0 and got[6] > 0.9
    assert all((r.x == r.y) == (r.near_y == 1) for r in found.collect())


def sketched(text):
    return syncmers.sketch(np.frombuffer(text.encode(), np.uint8))


def plain_common(x, y):
    """Length of the longest common subsequence by the usual table."""
    row = [0] * (len(y) + 1)
    for a in x:
        before = 0
        for j, b in enumerate(y):
            before, row[j + 1] = row[j + 1], before + 1 if a == b else max(row[j], row[j + 1])
    return row[-1]


def test_chain_is_the_longest_common_subsequence():
    rng = np.random.default_rng(6)
    for _ in range(200):
        x, y = (rng.permutation(60)[:rng.integers(0, 40)].astype(np.uint32) for _ in range(2))
        assert syncmers.longest_chain(x, y) == plain_common(x.tolist(), y.tolist())
    x, y = (rng.integers(0, 5, 50).astype(np.uint32) for _ in range(2))  # repeated anchors: a common subsequence, perhaps a shorter one
    assert 0 < syncmers.longest_chain(x, y) <= plain_common(x.tolist(), y.tolist())


def test_monotonous_and_very_long_texts_stay_small():
    assert len(sketched("a" * 100_000)) == 1 and len(sketched("abcde " * 20_000)) <= 6
    long = prose(60, 20_000) * 90  # about 10 MB
    tracemalloc.start()
    x, y = sketched(long), sketched(long[5_000_000:] + long[:5_000_000])
    assert 0.4 < syncmers.likeness(x, y) < 1
    assert tracemalloc.get_traced_memory()[1] < 300_000_000
    tracemalloc.stop()


def test_a_short_passage_is_found_in_long_texts():
    passage = prose(20, 50)
    a, b = (f"{prose(21 + i, 3000)} {passage} {prose(31 + i, 3000)}" for i in range(2))
    assert 0.004 < syncmers.likeness(sketched(a), sketched(b)) < 0.02


def test_insertions_cost_only_their_own_share():
    parts = [prose(40 + i, 300) for i in range(4)]
    longer = f" {prose(50, 35)} ".join(parts)
    assert syncmers.likeness(sketched(" ".join(parts)), sketched(longer)) > 0.9
    assert syncmers.likeness(sketched(" ".join(parts)), sketched(" ".join(parts[::-1]))) < 0.4


def test_syncmers_match_their_definition(monkeypatch):
    data = np.frombuffer(prose(9, 60).encode(), np.uint8)
    inner = syncmers._inner_hashes(data)
    span = syncmers.OUTER - syncmers.INNER + 1
    expected = [i for i in range(len(data) - syncmers.OUTER + 1) if inner[i:i + span].min() in (inner[i], inner[i + span - 1])]
    assert syncmers.anchors(data)[0].tolist() == expected
    whole = syncmers.anchors(data)
    monkeypatch.setattr(syncmers, "PIECE", 50)
    assert all((a == b).all() for a, b in zip(whole, syncmers.anchors(data)))


def test_archives_give_back_every_page(spark):
    same = "<p>" + "z" * 1200
    rows = [(1, "u", same), (2, None, same), (3, "x\r\ny", "é" * 10), (4, "u", None), (5, "u", "é" * 10), (9, "u", same), (None, "u", "no number")]
    paths = web_archives.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), web_archives.new_folder(spark, "test-archives"))
    got = {r.page_id: r for r in web_archives.read_archives(paths).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        r, data = got[page], (html or "").encode()
        repeated = page in (1, 2)
        assert (r.record_type, r.refers_to) == (("revisit", 9) if repeated else ("response", None))
        assert r.payload_bytes == len(data) and (repeated or r.payload == data)
    assert web_archives.read_archives(paths.limit(0)).count() == 0


def test_damaged_records_are_refused():
    good = web_archives.encode_record(1, "u", b"abc", "a9993e364706816aba3e25717850c26c9cd0d89d", None, False, "2025-01-01T00:00:00Z")
    assert web_archives.decode_record(good)[4] == b"abc"
    # Deliberately corrupted copies.
    for bad in (good.replace(b"abc", b"abd"), good[:-1], good.replace(b"WARC-Type", b"WARC-Kind"), b"no record"):
        with pytest.raises(web_archives.BadRecord):
            web_archives.decode_record(bad)


def test_personal_data_counts_per_kind(spark, scratch_dir):
    # Made up for the test.
    text = "ann@example.org, 10.0.0.1, 10.0.0.2, +1 202 555 0100, bob@example.org and eve@example.org"
    table(spark, [(1, text, "a"), (2, "4111 1111 1111 1111", "a"), (3, None, "a")]).write.parquet(f"{scratch_dir}/documents.parquet")
    got = jobs.personal_data_spans(spark, scratch_dir).select("doc_id", "n_email", "n_ip", "n_card", "n_phone").collect()
    assert sorted(map(tuple, got)) == [(1, 3, 2, 0, 1), (2, 0, 0, 1, 0), (3, 0, 0, 0, 0)]


def test_personal_data_spans_and_masks(spark, empty):
    # Made-up addresses and numbers.
    text = "é mail a.b@c.example.com, ip 10.0.0.1 999.1.1.1 card 4111 1111 1111 1111 no 4111 1111 1111 1112 call +1 (555) 010-9999."
    docs = table(spark, [(1, text, "a"), (2, None, "a"), (3, "plain", "a"), (1, text, "a")])
    got = {r.doc_id: r.t for r in personal_data.personal_spans(docs).select("doc_id", personal_data.spans_text("base").alias("t")).collect()}
    at = [(k, text.index(v), text.index(v) + len(v)) for k, v in
          (("email", "a.b@c.example.com"), ("ip", "10.0.0.1"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"))]
    assert got == {1: ",".join("%s:%d:%d" % a for a in at), 2: "", 3: ""}
    clean = personal_data.without_personal_data(docs)
    texts = [r.text for r in clean.orderBy("doc_id").collect()]
    assert clean.columns == docs.columns and texts[2:] == [None, "plain"]
    assert texts[0] == texts[1] == "é mail <EMAIL>, ip <IP> 999.1.1.1 card <CARD> no 4111 1111 1111 1112 call <PHONE>."
    assert personal_data.without_personal_data(empty).count() == 0


def test_texts_without_personal_data_stay_in_their_task(spark):
    docs = table(spark, [(i, f"plain {i}", "a") for i in range(40)] + [(40, "ann@example.org", "a")]).repartition(7, "doc_id")  # a made-up address
    at = dict(docs.select("doc_id", F.spark_partition_id()).collect())
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with many findings
    try:
        got = personal_data.without_personal_data(docs).select("doc_id", "text", F.spark_partition_id()).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted(r[:2] for r in got) == [*((i, f"plain {i}") for i in range(40)), (40, "<EMAIL>")]
    assert all(task == at[i] for i, _, task in got if i < 40)


def test_contexts_of_known_numbers_reveal_unknown_ones(spark):
    # Made-up numbers; the last one fails the card check but stands in the same context.
    cards = ["4111111111111111", "5500005555555559", "4012888888881881", "5555555555554444", "4222222222222220", "5105105105105100",
             "4000056655665556", "5200828282828210", "4242424242424242", "5454545454545454", "4000002500003155", "2223003122003222"]
    known = [c for c in cards if sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(c[::-1])) % 10 == 0]
    docs = table(spark, [(i, f"paid with card {c} today", "a") for i, c in enumerate(known)] + [(99, "paid with card 4111111111111112 today", "a"),
                                                                                            (100, "order 4111111111111112 shipped", "a")])
    got = {r.doc_id: r.t for r in personal_data.personal_spans(docs).select("doc_id", personal_data.spans_text("spans").alias("t")).collect()}
    assert got[99] == "card:15:31" and got[100] == ""


def plain_spans(text):
    """The fixed patterns by a plain scan."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10 == 0

    def count(m):
        return len(re.sub("[^0-9]", "", m[0]))

    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= count(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= count(m) <= 15)}
    return ",".join(f"{k}:{m.start()}:{m.end()}" for k, (p, ok) in rules.items() for m in re.finditer(p, text or "") if ok(m))


def test_base_spans_equal_a_plain_scan(spark, data_root):
    # Made-up numbers and addresses, strung together at random.
    rng = random.Random(8)
    parts = ["+1(2)3(4)5(6)7(8)", "10.0.0.1", "1.2.3.4.5", "300.1.1.1", "4111 1111 1111 1111", "4111-1111", "a.b@c.de", "@x.y", "é", "+49 30 1234567", "12", ".", "-", " ", "\n"]
    texts = ["+1(2)3(4)5(6)7(8)", "x 10.0.0.7 +1 555 010 9999\n" * 2000, *["".join(rng.choices(parts, k=rng.randrange(1, 12))) for _ in range(300)]]
    found = personal_data.personal_spans(table(spark, [(i, t, "a") for i, t in enumerate(texts)]))
    got = {r.doc_id: r.t for r in found.select("doc_id", personal_data.spans_text(F.col("base")).alias("t")).collect()}
    assert [got[i] for i in range(len(texts))] == [plain_spans(t) for t in texts]


def test_contexts_reveal_other_spellings(spark):
    # Made-up numbers and addresses.
    known = [f"please call +1 (555) 010-{1000 + i} or write to user{i}@mail.example.com today" for i in range(20)]
    new = ["please call 020 7946 0958 now", "or write to jane at example dot com today", "or write to user@localhost.", "invoice 020 7946 0958 paid", "we met at noon dot"]
    docs = table(spark, [(i, t, "a") for i, t in enumerate(known + new)])
    got = {r.doc_id: r.t for r in personal_data.personal_spans(docs).select("doc_id", personal_data.spans_text(F.col("spans")).alias("t")).collect()}
    assert [got[i] for i in range(20, 25)] == ["phone:12:25", "email:12:35", "email:12:26", "", ""]
    assert all(got[i] == plain_spans(t) for i, t in enumerate(known))


def test_mix_meets_targets(docs, rows, empty):
    got = mixing.mix_sources(docs).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len(WORD.findall(t or "")) for _, t, _ in rows)
    sources = got.assign(taken=got["size"] * got.copies).groupby("source", dropna=False).agg(
        taken=("taken", "sum"), target=("target", "first"), size=("source_size", "first"), most=("size", "max"))
    assert abs(sources.target.sum() - 1.5 * sources["size"].sum()) < 1e-6 and (sources.target <= 2 * sources["size"] + 1e-6).all()
    assert ((sources.taken - sources.target).abs() <= sources.most / 2 + 1).all() and got.copies.max() <= 2
    assert mixing.mixed_documents(docs).count() == got.copies.sum() and mixing.mixed_documents(empty).count() == 0


def test_targets_match_sharing_in_rounds(spark):
    rng = random.Random(12)
    for n in (1, 2, 5, 9):
        sizes = {f"s{i}": rng.choice([0, 5, 100, 3000, 90_000]) + 1 for i in range(n)}
        weight = {s: (3, 1, 2)[i % 3] for i, s in enumerate(sorted(sizes))}
        target, left, open_ = {}, 1.5 * sum(sizes.values()), set(sizes)
        while open_:  # full sources leave, the others share what is left
            share = {s: left * weight[s] / sum(weight[o] for o in open_) for s in open_}
            full = {s for s in open_ if share[s] > 2 * sizes[s]}
            target |= {s: 2 * sizes[s] for s in full} or share
            left -= sum(2 * sizes[s] for s in full)
            open_ = open_ - full if full else set()
        got = {r.source: r.target for r in mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()}
        assert got == pytest.approx(target)


def test_quality_statistics_match_a_plain_count(docs, rows, empty):
    text = "a b c a b c\n#x| <y>\n#x| <y>\n \n" + "w " * 60
    more = docs.unionAll(table(docs.sparkSession, [(50, text, "a")]))
    got = {r.doc_id: r for r in line_rules.judged(more).collect()}
    for i, t, _ in [*rows, (50, text, "a")]:
        w = WORD.findall(t or "")
        runs: dict = {}
        for k in range(len(w) - 2):
            runs.setdefault(tuple(w[k:k + 3]), []).append(k)
        repeated = {k + d for at in runs.values() if len(at) > 1 for k in at for d in range(3)}
        lines = [x for x in (t or "").split("\n") if WORD.search(x)]
        if i is not None:
            assert (got[i].n_words, got[i].word_chars, got[i].n_symbols, got[i].n_dup_lines, got[i].n_repeat_words) == (
                len(w), sum(map(len, w)), sum((t or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
    assert line_rules.passing(empty).count() == 0


def test_boilerplate_depletes_documents_but_one(spark):
    shared = prose(10, 60)
    docs = table(spark, [(i, f"{shared}\n{prose(100 + i, 10)}", "a") for i in range(30)] + [(99, prose(11, 80), "a")])
    kept = {r.doc_id for r in line_rules.passing(docs).collect()}
    assert len(kept) == 2 and 99 in kept


def test_boilerplate_lines_are_cut_from_kept_documents(spark):
    shared = prose(10, 40)
    own = [(prose(200 + i, 30), prose(300 + i, 30)) for i in range(30)]
    docs = table(spark, [(i, f"{a}\n\n {shared.upper()}  \n{b}", "a") for i, (a, b) in enumerate(own)])
    got = {r.doc_id: r for r in line_rules.passing(docs).collect()}
    holder, = (i for i in got if shared.upper() in got[i].text)
    assert len(got) == 30 and got[holder].n_chars is None
    assert all((got[i].text, got[i].n_chars) == (f"{a}\n\n{b}", len(a) + len(b) + 2) for i, (a, b) in enumerate(own) if i != holder)


def test_every_shared_line_stays_in_a_surviving_document(spark):
    a, b, c, d = (prose(400 + i, 40) for i in range(4))
    docs = table(spark, [(0, d, "a"), (1, f"{a}\n{prose(500, 5)}", "a"), (2, f"{b}\n{prose(501, 5)}", "a")]
                 + [(i, f"{a}\n{b}\n{c}\n{d}\n{prose(510 + i, 8)}", "a") for i in range(3, 33)])
    kept = {r.doc_id: r.text for r in line_rules.passing(docs).collect()}
    assert all(any(line in text for text in kept.values()) for line in (a, b, c, d)) and len(kept) < 5


def test_a_chain_of_texts_ends_in_few_rounds(spark, monkeypatch):
    rounds = []
    monkeypatch.setattr(line_rules, "saved", lambda df, name: rounds.append(name) or df.checkpoint())
    n = 2000  # text i shares a line with each neighbour and needs both
    held = spark.range(n).select(F.xxhash64("id").alias("text_key"), F.explode(F.array("id", F.col("id") + 1)).alias("line"), F.lit(10).alias("words"), F.lit(20).alias("needed"))
    kept = line_rules._keepers(held).toPandas()
    assert rounds.count("given-lines") < 20 and (kept.groupby("text_key").size() == 2).all() and kept.line.is_unique
    holders = {hash_: i for i, hash_ in enumerate(r[0] for r in spark.range(n).select(F.xxhash64("id")).collect())}
    alive = sorted(holders[k] for k in kept.text_key.unique())
    assert alive[0] <= 1 and alive[-1] >= n - 2 and all(b - a in (2, 3) for a, b in zip(alive, alive[1:]))  # no text could be added


def test_line_limits_follow_the_size_of_the_host(spark):
    rare, frequent = prose(14, 60), prose(15, 60)

    def kept(n):  # of each 1000 documents, 8 hold one line and 30 another
        lines = [rare if i % 1000 < 8 else frequent if i % 1000 < 38 else prose(5000 + i, 60) for i in range(n)]
        docs = table(spark, [(i, f"{line}\nno {prose(9000 + i, 9)}", "a") for i, line in enumerate(lines)])
        return {r.doc_id for r in line_rules.judged(docs).filter("kept").collect()}

    for n in (1000, 3000):
        found = kept(n)
        assert found >= {i for i in range(n) if not 8 <= i % 1000 < 38} and len(found) == n - 30 * n // 1000 + 1


def test_licenses_in_odd_places(spark):
    texts = {1: "Released under the MIT license.", 2: "x apache  license, VERSION 2.0 and CC BY-NC 4.0", 3: "under the mit", 4: None, 5: "",
             6: prose(12, 3000) + " This work is licensed under the GNU public license, version 3. " + prose(13, 50), 7: "the license of version 3"}
    got = {r.doc_id: r for r in licenses.scan_licenses(table(spark, [(i, t, "a") for i, t in texts.items()])).collect()}
    assert [got[i].base_labels for i in range(1, 8)] == ["mit", "apache-2,cc-by-nc", "", "", "", "", ""]
    assert got[6].labels == "gpl-3" and got[6].score >= 0.8 and got[7].labels == got[3].labels == ""
    assert (got[1].first_word, got[2].first_word, got[2].last_word, got[3].first_word) == (1, 1, 7, None)


def test_license_search_finds_what_a_full_scan_finds():
    index = licenses.TemplateIndex(licenses.NOTICES, 80, {})
    rng = random.Random(3)
    for _ in range(100):
        words = (prose(rng.randint(0, 99), 30) + " ").split()
        words[10:10] = [w for w in rng.choice(licenses.NOTICES).text.split() if rng.random() < 0.9]
        hashes = licenses.word_hashes(" ".join(words))
        expected = set()
        for n in licenses.NOTICES:
            tokens, size = set(n.text.split()), len(n.text.split())
            for start in range(len(words)):
                for end in range(start + 1, start + size + size // 4 + 1):  # every block, also shorter ones
                    block = set(words[start:end])
                    if 100 * len(block & tokens) >= 80 * len(tokens) and block >= set(n.names.split()) and not block & set(n.never.split()):
                        expected.add(n.label)
        assert set(index.search(hashes)) == expected


def test_notices_get_their_own_license_only(spark):
    texts = {"Licensed under CC BY 4.0": "cc-by", "Licensed under CC BY-SA 4.0.": "cc-by-sa", "Licensed under CC BY-NC 4.0.": "cc-by-nc", "Released under the BSD license": "bsd",
             "released under the GPL license": "gpl", "released under the parks license": "", "Licensed under the GNU Lesser General Public License": "lgpl"}
    for n in licenses.NOTICES:  # every notice in an altered copy
        words = n.text.split()
        if len(words) > 9:
            words.remove(next(w for w in words if w not in n.names.split()))
            texts[f"{prose(70, 40)} {' '.join(words).upper()} {prose(71, 40)}"] = n.label
    got = licenses.scan_licenses(table(spark, [(i, t, "a") for i, t in enumerate(texts)])).collect()
    assert {r.doc_id: r.labels for r in got} == dict(enumerate(texts.values()))


def test_quality_scores_hold_on_unseen_documents(spark, data_root):
    tables = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    got = quality_model.quality_scores(docs, labels).join(labels, "doc_id").filter("held_out").toPandas()
    good, bad = (got[got.quality == q].score.to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95 and got.score.between(0, 1).all()


def test_quality_scores_without_labels(spark, docs, rows, empty):
    none = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    got = quality_model.quality_scores(docs, none).collect()
    assert len(got) == len(rows) and {r.score for r in got} == {0.5}
    assert quality_model.quality_scores(empty, none).count() == 0


def test_ridge_weights_solve_the_plain_equations(spark):
    rng = np.random.default_rng(2)
    x, y = rng.normal(size=(300, len(quality_model.STATISTICS))), rng.integers(0, 2, 300).astype(float)
    features = quality_model.Features(x.mean(0), x.std(0), 16, 4.0, 1)
    train = spark.createDataFrame([(a.tolist(), float(b)) for a, b in zip(x, y)], "x array<double>, y double").repartition(5)
    z = features(x)
    # Least squares with one extra row for each penalised weight; the constant has none.
    extra = np.sqrt(0.01 * np.sqrt(len(x))) * np.eye(17)[:16]
    plain = np.linalg.lstsq(np.vstack([z, extra]), np.concatenate([y, np.zeros(16)]), rcond=None)[0]
    assert np.allclose(quality_model.fit_ridge(train, features, 0.01), plain, atol=1e-6)


def test_shards_match_a_plain_running_sum(spark):
    rng = random.Random(9)
    texts = ["é" * rng.randrange(300) for _ in range(500)]
    got = {r.doc_id: (r.shard, r.slot) for r in sharding.byte_balanced_shards(table(spark, [(i, t, "a") for i, t in enumerate(texts)]), 7).collect()}
    sizes = [len(t.encode()) + 1 for t in texts]
    before, slots = 0, [0] * 7
    for i, size in enumerate(sizes):
        shard = (2 * before + size) * 7 // (2 * sum(sizes))
        assert got[i] == (shard, slots[shard])
        before, slots[shard] = before + size, slots[shard] + 1


def test_shards_are_contiguous_and_balanced(spark, docs, rows, empty):
    many = table(spark, [(i // 3, "x" * (i * 37 % 200), "a") for i in range(2000)])
    got = sharding.byte_balanced_shards(many, 16).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(sizes) == 16 and sizes.max() - sizes.min() <= 402
    assert (got.groupby("shard").slot.apply(lambda s: sorted(s) == list(range(len(s))))).all()
    ends = got.groupby("shard").doc_id.agg(["min", "max"])
    assert (ends["min"].to_numpy()[1:] >= ends["max"].to_numpy()[:-1]).all()
    few = {r.doc_id: r for r in sharding.byte_balanced_shards(docs, 4).collect()}
    assert all((few[i].size, few[i].text_crc32) == (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t, _ in rows if i is not None)
    assert sharding.byte_balanced_shards(empty, 4).count() == 0


def test_pipeline_stages_follow_each_other(spark, data_root):
    import corpus_pipeline
    tables = os.path.join(data_root, "odd")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    columns, count = docs.columns, docs.count()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, tables), "stage")
        assert docs.columns == columns and docs.count() > 0.5 * count, name
    assert corpus_pipeline.pack_sequences(spark, docs, tables).select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
