"""The corpus operators against brute force, the tokenizer library and held-out labels.

All texts are made up for the tests, personal data and insults included.
"""

from __future__ import annotations

import hashlib
import math
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import regex
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tarmac.llm import bpe, contamination, language, line_runs, near_copies, prefix_tokens, pseudonyms, queries, search, url_trust
from tarmac.llm.words import hash_words

ODD_TEXTS = [(None, "a b c"), (901, None), (902, ""), (903, "!!"), (904, "x" * 60_000), (904, "twice the same id"), (905, "same"), (905, "same")]
SCHEMA = "doc_id long, text string"


def vocabulary(name):
    path = os.path.join(os.environ["TOKENIZER_DIR"], name)
    with open(path, encoding="utf-8") as file:
        return file.read(), Tokenizer.from_file(path)


def words(text):
    return re.findall(r"[a-z0-9\x80-\U0010ffff]+", (text or "").lower())


def strange_texts(count=300):
    pick = random.Random(1)
    letters = "aB 'rellsvΣİ  \n\t!.,12é漢😀ß²\x85"
    ends = ["", "<|endoftext|>'re  x", " the quick  'll", "<|startoftext|>"]
    return ["".join(pick.choice(letters) for _ in range(pick.randint(0, 30))) + pick.choice(ends) for _ in range(count)]


def test_prefix_counts_are_those_of_the_library():
    definition, library = vocabulary("byte_bpe_50k.json")
    counter = prefix_tokens.PrefixCounter(definition)
    for text in strange_texts(150):
        want = [len(library.encode(text[:k], add_special_tokens=False).ids) for k in range(len(text) + 1)]
        assert counter.prefix_counts(text) == want
        for budget in (0, 1, 5):
            assert counter.longest_prefix(text, budget) == max(k for k, n in enumerate(want) if n <= budget)


def test_token_counts_and_encodings_of_documents(spark):
    rows = [*enumerate(strange_texts()), *ODD_TEXTS]
    df = spark.createDataFrame(rows, SCHEMA)
    definition, library = vocabulary("byte_bpe_50k.json")
    want = Counter((i, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in rows)
    assert Counter((r.doc_id, r.n_bytes, r.n_tokens) for r in prefix_tokens.token_counts(df, definition, 5).collect()) == want
    definition, library = vocabulary("word_bpe_49k.json")
    encoded = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    want = Counter((i, tuple(ids), library.decode(ids, skip_special_tokens=False)) for i, ids in encoded)
    assert Counter((r.doc_id, tuple(r.ids), r.decoded) for r in bpe.encode(df, definition).collect()) == want


def test_every_character_is_split_as_the_library_does():
    """Also characters that Python or the library has no name for yet."""
    characters = regex.findall(r"[^\p{Cn}\p{Co}\p{Cs}]", "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)])))
    texts = ["".join(f"x{c}1{c} {c}!a\u0315{c}\n" for c in characters[k : k + 200]) for k in range(0, len(characters), 200)]
    definition, library = vocabulary("byte_bpe_50k.json")
    want = [len(e.ids) for e in library.encode_batch(texts, add_special_tokens=False)]
    assert prefix_tokens.PrefixCounter(definition).count_all(texts) == want
    definition, library = vocabulary("word_bpe_49k.json")
    want = [np.array(e.ids, "<u4").tobytes() for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [ids for ids, _ in bpe.FragmentEncoder(definition).encode(texts)] == want


def test_digests_are_those_of_the_library(spark):
    rows = [*enumerate(strange_texts(100)), *ODD_TEXTS]
    definition, library = vocabulary("word_bpe_49k.json")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    encoded = [(i, library.encode(t or "", add_special_tokens=False).ids) for i, t in rows]
    want = Counter(
        (i, len(ids), sha(np.array(ids, "<u4").tobytes()), sha(library.decode(ids, skip_special_tokens=False).encode())) for i, ids in encoded
    )
    df = spark.createDataFrame(rows, SCHEMA).withColumn("ids", F.lit("another column"))
    assert Counter(map(tuple, bpe.digests(df, definition).collect())) == want


def test_near_copies_are_those_of_all_pairs(spark, monkeypatch):
    pick = random.Random(3)
    base = [[f"w{pick.randrange(400)}" for _ in range(pick.randint(3, 200))] for _ in range(20)]
    rows = []
    for k in range(250):
        text = list(pick.choice(base))
        for _ in range(pick.choice([0, 0, 1, 2, 3, 6])):
            text[pick.randrange(len(text))] = f"w{pick.randrange(400)}"
        rows.append((k, " ".join(text)))
    rows += ODD_TEXTS
    sets = [{tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if (w := words(t)) else set() for _, t in rows]
    near = lambda a, b: bool(a and b) and len(a & b) >= 0.8 * len(a | b) - 1e-9
    links = [[j for j in range(len(rows)) if j != k and near(sets[k], sets[j])] for k in range(len(rows))]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min([root[k], *(root[j] for j in links[k])]) for k in range(len(rows))]
    least = defaultdict(list)
    for k, r in enumerate(root):
        least[r].append(-1 if rows[k][0] is None else rows[k][0])
    want = Counter((rows[k][0], min(least[r]), len(links[k])) for k, r in enumerate(root))
    df = spark.createDataFrame(rows, SCHEMA)
    for block in (512, 7):
        monkeypatch.setattr(near_copies, "BLOCK", block)
        found = near_copies.similar_documents(df).collect()
        assert Counter((r.doc_id, -1 if r.class_id is None else r.class_id, r.links) for r in found) == want
    assert near_copies.without_near_copies(df.withColumn("leader", F.lit(1))).columns == ["doc_id", "text", "leader"]


def test_repeated_runs_are_those_of_all_pairs(spark):
    pick = random.Random(5)
    for _ in range(3):
        pool = ["", *(" ".join(pick.choice("abcdefgh") for _ in range(pick.randint(1, 4))) for _ in range(6))]
        rows = [(k, "\n".join(pick.choice(pool) for _ in range(pick.randint(1, 14)))) for k in range(12)]
        lines = {k: [(n, line) for n, line in enumerate(t.split("\n")) if line] for k, t in rows}
        places = [(k, n) for k in lines for n in range(len(lines[k]))]
        want = set()
        for late, (a, i) in enumerate(places):
            for b, j in places[:late]:
                n = size = 0
                while i + n < len(lines[a]) and j + n < len(lines[b]) and lines[a][i + n][1] == lines[b][j + n][1]:
                    size, n = size + len(lines[a][i + n][1].split()), n + 1
                want |= {(a, lines[a][i + k][0]) for k in range(n)} if size >= 6 else set()
        found = line_runs.repeated_runs(spark.createDataFrame(rows + rows[:2], SCHEMA), 6).collect()
        assert {(r["__id"], r["place"]) for r in found} == want


def test_line_runs_keep_every_row_and_column(spark):
    passage = " ".join(f"w{k}" for k in range(60))
    rows = [(1, f"first\n{passage}"), (2, f"{passage}\nlast"), (3, passage), *ODD_TEXTS]
    df = spark.createDataFrame(rows, SCHEMA).withColumn("line", F.lit(0)).withColumn("words", F.lit(0))
    out = line_runs.without_repeated_runs(df)
    assert out.columns == df.columns and out.count() == len(rows)
    texts = {r.doc_id: r.text for r in out.where("doc_id < 4").collect()}
    assert texts == {1: f"first\n{passage}", 2: "last", 3: ""}


def test_blank_lines_do_not_end_a_run(spark):
    one, two = (" ".join(f"{p}{k}" for k in range(30)) for p in "vw")
    rows = [(1, f"{one}\n\n{two}"), (2, f"{one}\n\n{two}\nlast"), (3, f"first\n{one}\n{two}"), (4, f"{one}\nlast")]
    out = line_runs.without_repeated_runs(spark.createDataFrame(rows, SCHEMA))
    assert {r.doc_id: r.text for r in out.collect()} == {1: rows[0][1], 2: "\nlast", 3: "first", 4: rows[3][1]}


def test_edited_passages_are_found_and_others_are_not(spark):
    pick = random.Random(2)
    text = lambda n: [f"w{int(pick.random() ** 2 * 3000)}" for _ in range(n)]
    items = [(k, text(40)) for k in range(20)]
    rows = [(k, " ".join(text(300))) for k in range(100, 200)]
    for k, item in items:
        copy = [w if pick.random() > 0.1 else "changed" for w in item]
        rows.append((k, " ".join(text(50) + copy + text(50))))
    df = spark.createDataFrame(rows + ODD_TEXTS, SCHEMA)
    benchmark = spark.createDataFrame([(k, " ".join(i)) for k, i in items] + [(90, None), (91, "too short")], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in contamination.passages(df, benchmark).collect()} == {(k, k) for k in range(20)}
    assert contamination.without_passages(df, benchmark).count() == 100 + len(ODD_TEXTS)


def test_exact_copies_do_not_hide_an_edited_one(spark):
    item = [f"w{k}" for k in range(40)]
    edited = ["changed" if k % 6 == 5 else w for k, w in enumerate(item)]
    rows = [(1, " ".join(item)), (2, " ".join(["before", *edited, "after"])), (3, " ".join(item[:4] + ["other"] * 40))]
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    found = contamination.passages(spark.createDataFrame(rows, SCHEMA), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 7), (2, 7)}


def test_passages_are_those_of_aligning_all_pairs(spark):
    """Also of short items, with words changed, left out or put in at any distance from each other."""
    pick, items, rows = random.Random(8), [], []
    for k in range(30):
        items.append((k, " ".join(f"w{int(pick.random() ** 2 * 300)}" for _ in range(pick.choice([1, 2, 3, 5, 8, 20, 40])))))
    for k in range(240):
        text, every = items[k % 30][1].split(), pick.choice([2, 3, 4, 6])
        edited = [e for i, w in enumerate(text) for e in ([w] if i % every else pick.choice([["new"], [], [w, "new"], [w]]))]
        rows.append((k, " ".join([f"w{pick.randrange(300)}" for _ in range(pick.randrange(60))] + edited + ["end"])))
    rows += ODD_TEXTS
    hashed = lambda text: hash_words(pa.array([text], pa.string())).hashes
    want = {(i, k) for i, t in rows for k, item in items if contamination.alignment(hashed(item), hashed(t)) >= 0.6}
    found = contamination.passages(spark.createDataFrame(rows, SCHEMA), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and len(want) > 150
    pairs = [(hashed(item), hashed(f"{t} {t}")) for _, t in rows[:60] for _, item in items]
    full = [contamination.alignment(*pair) for pair in pairs]
    assert [s if s >= 0.6 else 0 for s in full] == [s if (s := contamination.best_alignment(*pair, 0.6)) >= 0.6 else 0 for pair in pairs]
    fourth = " ".join("new" if k % 4 == 3 else f"v{k}" for k in range(40))
    item = spark.createDataFrame([(1, " ".join(f"v{k}" for k in range(40)))], "item_id long, text string")
    assert contamination.passages(spark.createDataFrame([(1, fourth)], SCHEMA), item).count() == 1


def test_search_is_that_of_scoring_all_documents(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 90)
    pick = random.Random(4)
    rows = [(k, " ".join(f"w{int(pick.random() ** 3 * 500)}" for _ in range(pick.randint(1, 150)))) for k in range(300)] + ODD_TEXTS
    bags = [(i, Counter(words(t))) for i, t in rows]
    full = [b for _, b in bags if b]
    mean, texts = sum(b.total() for b in full) / len(full), Counter(w for b in full for w in b)
    found = defaultdict(list)
    asked = spark.createDataFrame(rows[:300:20], "query_id long, text string")
    for r in search.top_documents(spark.createDataFrame(rows, SCHEMA), asked, 10).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.doc_id, round(r.score, 6)))
    idf = {w: math.log(1 + (len(full) - n + 0.5) / (n + 0.5)) for w, n in texts.items()}
    for query, text in rows[:300:20]:
        score = lambda b: sum(idf[w] * b[w] * 2.2 / (b[w] + 1.2 * (0.25 + 0.75 * b.total() / mean)) for w in set(words(text)) & set(b))
        best = sorted((-round(s, 9), -1 if i is None else i) for i, b in bags if (s := score(b)) > 0)[:10]
        assert found[query] == [(None if i == -1 else i, pytest.approx(-s, abs=2e-6)) for s, i in best]


def test_search_keeps_one_copy_of_queries_for_all_shards(spark, monkeypatch):
    monkeypatch.setattr(search, "SHARD_DOCUMENTS", 5)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 4)
    rows = spark.createDataFrame([(k, f"w{k % 7} v{k % 3} all") for k in range(42)], SCHEMA)
    found = search.top_documents(rows, rows.withColumnRenamed("doc_id", "query_id"), 2)
    assert "explode(sequence(" not in found._jdf.queryExecution().toString()
    best = {(r.query_id, r.doc_id) for r in found.collect()}
    assert best == {(k, k % 21 + add) for k in range(42) for add in (0, 21)}


def test_a_shard_answers_with_k_of_many_equal_documents():
    ids = [*range(200, 0, -1), None]
    shard = search.Shard(pa.table({"doc_id": pa.array(ids, pa.int64()), "text": ["a b c"] * 200 + ["a b c"]}), 3.0)
    places, scores = shard.best(np.unique(hash_words(pa.array(["a b"])).hashes), np.ones(2), 5)
    assert shard.ids.take(pa.array(places)).to_pylist() == [None, 1, 2, 3, 4] and len(set(scores)) == 1


def test_pseudonyms_keep_formats_and_links(spark):
    luhn = lambda s: sum(sum(divmod(int(c) * (1 + k % 2), 10)) for k, c in enumerate(reversed(s))) % 10 == 0
    rows = [
        (1, "4111111111111111 on 2013-05-30, ann.b1@mail.example.com, +1 (017) 555-7713"),
        (2, "4111 1111 1111 1111 on 30.05.2013 from 10.0.0.255"),
        (3, "2013-02-31 300.1.1.1 version 3.0"),
        *ODD_TEXTS,
    ]
    found = {r.doc_id: r.text for r in pseudonyms.pseudonymise(spark.createDataFrame(rows, SCHEMA), "key").collect()}
    one, two = found[1].split(), found[2].split()
    assert one[0] == "".join(two[:4]) != "4111111111111111" and luhn(one[0])
    assert one[2].strip(",") == "-".join(reversed(two[5].split("."))) != "2013-05-30"
    assert "@mail.example.com" in found[1] and "ann.b1" not in found[1] and "555-7713" not in found[1]
    assert all(int(x) < 256 for x in two[7].split(".")) and two[7] != "10.0.0.255"
    assert found[3] == rows[2][1] and found[901] is None
    days = spark.range(27 * 5411).select(pseudonyms.permute_number(F.col("id"), (27, 5411), "key").alias("n"))
    assert days.distinct().count() == 27 * 5411


def test_pseudonyms_stay_within_their_format(spark):
    card, secret = "3782 822463 10005", "0123456789abcdef" * 2
    names = [f"{c}@x.org" for c in "abcdefghijklmnopqrstuvwxyz"]
    month_first = [f"{m:02}/{d}/1985" for m in range(1, 13) for d in range(13, 29)]
    day_first = [f"{d:02}/{m:02}/1985" for m in range(1, 13) for d in range(1, 29)]
    stays = ["1700000000000", "3782 822463 10006", "31/31/1985", "4111111111111112"]
    texts = [card, secret, secret.upper(), *names, *month_first, *day_first, *stays]
    df = spark.createDataFrame(list(enumerate(texts)), SCHEMA)
    rows = pseudonyms.pseudonymise(df, "key").orderBy("doc_id").collect()
    new = dict(zip(texts, (r.text for r in rows)))
    assert re.fullmatch(r"\d{4} \d{6} \d{5}", new[card]) and new[card] != card
    assert re.fullmatch("(?:[0-9]{10}[a-f]{6}){2}", new[secret]) and re.fullmatch("(?:[0-9]{10}[A-F]{6}){2}", new[secret.upper()])
    assert {new[n] for n in names} == set(names) and len({(ord(new[n][0]) - ord(n[0])) % 26 for n in names}) > 5
    assert all(int(new[d][3:5]) > 12 and int(new[d][:2]) <= 12 for d in month_first)
    assert len({new[d] for d in month_first + day_first}) == len(month_first + day_first)
    assert all(new[t] == t for t in stays)
    assert pseudonyms.pseudonymise(df.limit(0), "key").collect() == []


def test_pseudonyms_of_very_long_mail_addresses(spark):
    text = "ann@" + "mail." * 200_000 + "com"
    found = pseudonyms.pseudonymise(spark.createDataFrame([(1, text)], SCHEMA), "key").first()
    assert found.found == 1 and found.text.endswith(text[3:]) and not found.text.startswith("ann")


def test_links_spread_trust_and_distrust(spark):
    rules = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow", "net/es/": "block"}
    rows = [
        (1, "HTTP://WWW.Example.com/en/x?q", "<a href='http://friend.org/a'>", "www.example.com/en/", "allow"),
        (2, "http://a.example.com/en/", "", "example.com/en/", "block"),
        (3, "http://friend.org/x", None, None, "allow"),
        (4, "http://bad.net/es/1", "", "net/es/", "block"),
        (5, "http://spam.org/", '<A HREF = "https://bad.net/es/1">', None, "block"),
        (6, None, None, None, "allow"),
        (7, "no scheme", "", None, "allow"),
        (8, "http://x.com", "", None, "allow"),
    ]
    pages = spark.createDataFrame([r[:3] for r in rows], "page_id long, url string, html string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_trust.judge(pages, rules).collect()}
    assert found == {r[0]: r[3:] for r in rows}


def test_languages_of_held_out_documents(spark, mid_dir):
    found = queries.document_languages(spark, mid_dir).where("held_out")
    known = spark.read.parquet(f"{mid_dir}/documents.parquet").select("doc_id", "lang").join(found, "doc_id")
    assert known.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    codes = language.codewords(12)
    assert min((codes[a] != codes[b]).sum() for a in range(12) for b in range(a)) >= 10
