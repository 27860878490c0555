"""The corpus operators against brute force, exact round trips and held-out accuracy, on rows made up here."""

from __future__ import annotations

import base64
import hashlib
import math
import os
import random
import re
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from kassa.llm import (chat, columns, components, context_trees, decontamination, language, main_text, packing, quality_rules, sharding,
                       simhash, web_archive)
from kassa.llm.text_statistics import text_statistics
from kassa.llm.tokens import TextEncoder

SCHEMA = "doc_id long, text string, shard string"
WORDS = "the of river stone über naïve and light 日本 go ran far".split()


def texts(n: int, seed: int = 0) -> list[str]:
    """Random word salad with odd white space."""
    rng = random.Random(seed)
    return ["".join(rng.choice(WORDS) + rng.choice([" ", " ", " ", "\n", ". ", "  "]) for _ in range(rng.randrange(3, 120))) for _ in range(n)]


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    made = texts(40)
    odd = [None, "", " \n ", "...", "a", "<|endoftext|> \x1c x", "very " * 9000]
    return [(i, t, "clash") for i, t in enumerate([*made, *odd, made[0], made[1]])]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def test_encoder_gives_the_ids_of_the_library(tokenizer_file, rows):
    plain = Tokenizer.from_file(tokenizer_file)
    encoder = TextEncoder(tokenizer_file)
    for text in [t or "" for _, t, _ in rows] + ["  a  b", " the\n the", "x \n\n y ", " 's it's", "　b  ", "a<|endoftext|><|endoftext|>\n b  <|endoftext|>"]:
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_offsets_and_control_strings_equal_the_tokenizer(rows, tokenizer_file):
    control = [chat.TURN, chat.SAYS, chat.END]
    plain = Tokenizer.from_file(tokenizer_file)
    plain.add_special_tokens(control)
    encoder = TextEncoder(tokenizer_file, control)
    for text in ["", *[chat.render([("user", t or ""), ("assistant", "né 日本 \U0001f9ea  ")])[0] for _, t, _ in rows]]:
        ids, offsets = encoder.encode_with_offsets(text)
        want = plain.encode(text, add_special_tokens=False)
        assert ids.tolist() == want.ids
        character = [i for i, c in enumerate(text) for _ in c.encode()]
        ends = np.cumsum(encoder.lengths[ids]).tolist()
        assert [tuple(o) for o in offsets] == [(character[a], character[b - 1] + 1) for a, b in zip([0, *ends], ends)]
        assert not text or ends[-1] == len(character)


def test_first_fit_decreasing_is_first_fit():
    rng = random.Random(1)
    for _ in range(30):
        lengths = [rng.randrange(1, 101) for _ in range(rng.randrange(0, 60))]
        free, want = [], [None] * len(lengths)
        for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
            b = next((b for b, room in enumerate(free) if room >= lengths[i]), len(free))
            free += [100] * (b == len(free))
            want[i] = (b, 100 - free[b])
            free[b] -= lengths[i]
        assert packing.first_fit_decreasing(lengths, 100) == want


def test_packing_is_an_exact_partition(docs, none, rows, tokenizer_file):
    pieces = packing.pack_documents(docs, tokenizer_file, capacity=64).collect()
    encoder, by_doc, by_sequence = TextEncoder(tokenizer_file), defaultdict(list), defaultdict(list)
    for p in pieces:
        by_doc[p["doc_id"]].append((p["start"], bytes(p["ids"])))
        by_sequence[p["sequence_id"]].append((p["offset"], p["length"]))
    assert {i: b"".join(ids for _, ids in sorted(parts)) for i, parts in by_doc.items()} == {
        i: encoder.encode(t or "").tobytes() + b"\1\0\0\0" for i, t, _ in rows}
    for parts in by_sequence.values():
        at = 0
        for offset, length in sorted(parts):
            assert offset == at
            at += length
        assert at <= 64
    assert packing.pack_documents(none, tokenizer_file).count() == 0


def test_jump_hash_moves_rows_only_to_the_new_shard():
    keys = np.arange(20_000, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    for n in (1, 2, 7, 16):
        old, new = sharding.jump_hash(keys, n), sharding.jump_hash(keys, n + 1)
        assert set(new[old != new]) == {n}
        assert abs((old != new).mean() - 1 / (n + 1)) < 0.02
        assert old.min() == 0 and old.max() == n - 1


def test_slots_have_no_gaps(spark, docs, none):
    more = docs.union(docs).union(spark.createDataFrame([(None, "x", "clash")] * 3, SCHEMA))
    slots = defaultdict(list)
    out = sharding.assign_shards(more, 5).collect()
    for r in out:
        slots[r["shard"]].append(r["slot"])
        assert r["grown_shard"] in (r["shard"], 5)
    assert len(out) == more.count() and all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert sharding.assign_shards(none, 5).count() == 0


def test_text_statistics_match_plain_python(docs):
    for text, got in docs.select("text", text_statistics(F.col("text"))).collect():
        text = text or ""
        words, places = re.findall("[^ \t-\r]+", text), defaultdict(list)
        for i in range(len(words) - 2):
            places[tuple(words[i:i + 3])].append(i)
        covered = {j for p in places.values() if len(p) > 1 for i in p for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if re.search("[^ \t-\r]", x)]
        assert tuple(got)[:5] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                                  len(lines) - len(set(lines)), len(covered))


def test_rules_separate_junk_from_unseen_text(spark):
    # Made-up junk: every word carries symbols, or one word fills the text.
    good, rng = texts(400, 3), random.Random(4)
    bad = [" ".join(w + "$$$" for w in t.split()) if rng.random() < 0.5 else "spam " * rng.randrange(60, 90) for t in texts(400, 5)]
    labelled = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good[:300] + bad[:300])], SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 300)) for i in range(600)] + [(None, 1), (9999, 0), (3, None)], "doc_id long, quality int")
    rules = quality_rules.learn_from_labels(labelled, labels)
    unseen = spark.createDataFrame([(i, t, "x") for i, t in enumerate(good[300:] + bad[300:])], SCHEMA)
    verdicts = {r["doc_id"]: r["good"] for r in quality_rules.judge_quality(unseen, rules).collect()}
    assert sum(v == (i < 100) for i, v in verdicts.items()) >= 196
    assert quality_rules.learn_from_labels(labelled, labels.limit(0)) == []


def test_rules_are_learned_on_as_many_partitions_as_the_labelled_rows_fill(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(quality_rules, "learn_rules", lambda labelled: seen.append((labelled.rdd.getNumPartitions(), labelled.count())))
    scattered = spark.range(0, 6000, 1, 100).select(F.col("id").alias("doc_id"), F.lit("some words").alias("text"))
    quality_rules.learn_from_labels(scattered, scattered.select("doc_id", F.lit(1).alias("quality")))
    assert seen == [(2, 6000)]


def test_rules_find_rare_junk_beside_an_extreme_row(spark):
    # Made-up rates: 2% of the rows are full of symbols, one of them fifty times as much as the others.
    rng = random.Random(10)
    made = [(i % 50 == 0, i % 3 == 0, 50.0 if i == 0 else rng.uniform(0.5, 1) if i % 50 == 0 else rng.uniform(0, 0.02)) for i in range(6000)]
    frame = spark.createDataFrame(made, "reject boolean, prune boolean, symbols double")
    labelled = frame.select("reject", "prune", F.struct(*[
        (F.col("symbols") if n == "symbols_per_word" else F.lit(1.0)).alias(n) for n in quality_rules.RATES]).alias("rates"))
    kept = labelled.where(quality_rules.keep_expression(quality_rules.learn_rules(labelled), F.col("rates")))
    assert (kept.where("reject").count(), kept.where("not reject").count()) == (0, 5880)


def test_decontamination_matches_brute_force(spark, docs, none):
    items = spark.createDataFrame([(1, texts(1)[0]), (2, "Ran FAR, go!"), (3, None), (4, "..."), (5, "nothing of the kind here")], "item_id long, text string")
    word = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")

    def lower(text):
        return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")

    windows = defaultdict(set)
    for item, text in items.collect():
        words = word.findall(lower(text))
        for k in range(len(words) - min(10, len(words)) + 1) if words else ():
            windows[tuple(words[k:k + 10])].add(item)
    for r in decontamination.find_contamination(docs, items).join(docs, "doc_id").collect():
        words, hit, found = word.findall(lower(r["text"])), set(), set()
        for w, owners in windows.items():
            for k in range(len(words) - len(w) + 1):
                if tuple(words[k:k + len(w)]) == w:
                    hit.update(range(k, k + len(w)))
                    found |= owners
        assert (r["n_words"], r["n_hit"], r["item_ids"]) == (len(words), len(hit), sorted(found))
    clean = decontamination.remove_contaminated(docs, items)
    assert clean.columns == docs.columns and 0 < clean.count() < docs.count()
    assert decontamination.find_contamination(none, items).count() == 0
    assert decontamination.remove_contaminated(docs, items.limit(0)).count() == docs.count()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(i, i + 1) for i in range(100, 140)] + [(7, i) for i in range(200, 260)] + [(1, 1), (None, 2), (5, 3), (3, 5)]
    got = {r["node"]: r["component"] for r in components.connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 100 for i in range(100, 141)} | {i: 7 for i in [7, *range(200, 260)]} | {3: 3, 5: 3}
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_close_fingerprints_are_all_linked(spark, monkeypatch):
    rng = random.Random(2)
    prints = {rng.getrandbits(64) for _ in range(200)}
    centre = rng.getrandbits(64)
    prints |= {centre ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for _ in range(150)}  # a crowded block
    prints = [p - (1 << 64) if p >> 63 else p for p in prints]
    want = {frozenset((i, j)) for i, a in enumerate(prints) for j, b in enumerate(prints[:i]) if ((a ^ b) & (1 << 64) - 1).bit_count() <= 2}
    frame = spark.createDataFrame(list(zip(prints, range(len(prints)))), "print long, node long")

    def groups(links):
        found = components.connected_components(spark.createDataFrame([tuple(x) for x in links], "a long, b long"))
        return {r["node"]: r["component"] for r in found.collect()}

    for small in (simhash.SMALL_BLOCK, 1000):
        monkeypatch.setattr(simhash, "SMALL_BLOCK", small)
        links = {frozenset((r["a"], r["b"])) for r in simhash.close_pairs(frame).collect()}
        assert links <= want and groups(links) == groups(want)


def test_near_duplicates_keep_one_of_each(spark, docs, none, rows):
    groups = {r["doc_id"]: r["component_id"] for r in simhash.near_duplicates(docs).collect()}
    first = {t or "": i for i, t, _ in reversed(rows)}
    assert len(groups) == len(rows) and all(groups[i] <= first[t or ""] for i, t, _ in rows)
    kept = simhash.drop_near_duplicates(docs.union(docs))
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted(set(groups.values())) and kept.columns == docs.columns
    assert simhash.near_duplicates(none).count() == 0
    assert simhash.drop_near_duplicates(spark.createDataFrame([(None, "x", "y")], SCHEMA)).count() == 1


def test_languages_of_unseen_texts(spark, none):
    # Made-up sentences from a few common words of each language.
    words = {"en": "the house is on a hill and we were there with them", "de": "das Haus ist auf dem Hügel und wir waren dort mit ihnen",
             "fr": "la maison est sur une colline et nous étions là avec eux", "es": "la casa está en una colina y estábamos allí con ellos"}
    rng = random.Random(6)
    made = [(i, " ".join(rng.choices(words[lang].split(), k=25)), lang) for i, lang in enumerate(list(words) * 50)]
    model = language.fit_languages(spark.createDataFrame(made[:120] + [(-1, None, "en"), (-2, "x", None)], "doc_id long, text string, lang string"))
    assert [model.predict(t)[0] for _, t, _ in made[120:]] == [lang for _, _, lang in made[120:]]
    assert [model.predict(t) for t in (None, "", "12 - 3")] == [("und", 0.0)] * 3
    assert language.fit_languages(none.withColumn("lang", F.lit("en"))).predict("some text") == ("und", 0.0)


def test_languages_of_any_size_are_learned(spark):
    # Made-up texts: five million different ones, and many copies of a single one.
    many = spark.range(5_000_000).select(F.concat(F.lit("the house on the hill "), "id").alias("text"), F.lit("en").alias("lang"))
    copies = spark.range(50_000).select(F.lit("das Haus auf dem Hügel").alias("text"), F.lit("de").alias("lang"))
    model = language.fit_languages(many.union(copies), per_language=4)
    assert model.families == {"germanic": ["de", "en"]}
    assert [model.predict(t)[0] for t in ("the house", "das Haus auf")] == ["en", "de"]


def test_unlabelled_corpus_passes_the_language_stage(spark):
    docs = spark.createDataFrame([(1, "some text", None), (2, "12 - 3", None), (3, None, None)], "doc_id long, text string, lang string")
    assert [r["doc_id"] for r in corpus_pipeline.known_language(spark, docs, "").collect()] == [1]


def test_context_trees_against_direct_mixing(spark, monkeypatch):
    monkeypatch.setattr(context_trees, "DEPTH", 5)
    train, depth = b"abracadabra abra", 5
    seen = defaultdict(lambda: [0, 0])
    raw = context_trees.END * depth + train + context_trees.END

    def steps(at, data):
        for j in range(8):
            yield data[at] >> (8 - j) | 1 << j, data[at] >> (7 - j) & 1

    for at in range(depth, len(raw)):
        for node, bit in steps(at, raw):
            for d in range(depth + 1):
                seen[raw[at - d:at], node][bit] += 1

    def estimate(a, b):
        return math.lgamma(a + .5) + math.lgamma(b + .5) - math.log(math.pi) - math.lgamma(a + b + 1)

    def weighted(context, node):
        own = estimate(*seen[context, node])
        if len(context) == depth:
            return own
        below = sum(weighted(c, n) for c, n in list(seen) if n == node and len(c) == len(context) + 1 and c[1:] == context)
        return np.logaddexp(own, below) - math.log(2)

    text, total = b"abra cad", 0.0
    data = context_trees.END * depth + text + context_trees.END
    for at in range(depth, len(data)):
        for node, bit in steps(at, data):
            mixed = 0.0
            for d in range(depth, -1, -1):
                context = data[at - d:at]
                counts = seen[context, node]
                own = (counts[bit] + .5) / (sum(counts) + 1)
                below = sum(weighted(c, n) for c, n in list(seen) if n == node and len(c) == d + 1 and c[1:] == context)
                share = 1 if d == depth else 1 / (1 + math.exp(below - estimate(*counts)))
                mixed = share * own + (1 - share) * mixed
            total += math.log10(mixed)
    frame = spark.createDataFrame([(1, train.decode(), True), (2, text.decode().upper(), False), (3, None, None)], "doc_id long, text string, fit boolean")
    got = {r["doc_id"]: r for r in context_trees.score_texts(frame, F.col("fit")).collect()}
    assert got[2]["score"] == pytest.approx(total, rel=1e-6)
    assert (got[1]["train_tokens"], got[1]["n_tokens"], got[2]["n_known"], got[3]["n_tokens"]) == (3, 3, 2, 1)
    assert got[1]["base_score"] == pytest.approx(3 * math.log10(2 / 7))


def test_scores_of_an_empty_table(none):
    assert context_trees.score_texts(none, F.lit(True)).count() == 0


def test_conversations_read_back_exactly(spark, tokenizer_file):
    # Made-up turns that look like the markup itself.
    odd = ["<|end|>", "<\\|turn|> <|says|>", "\\### Assistant: </turn> ok", "", None, " ends in a space ", "é日本<", "|> <\\\\|"]
    turns = [(i // 4, i % 4, ["user", "assistant"][i % 2], odd[i % len(odd)]) for i in range(32)] + [(None, 0, None, "x"), (0, 0, "user", odd[0])]
    rng = random.Random(8)
    rng.shuffle(turns)
    frame = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    out = chat.format_conversations(frame, tokenizer_file).collect()
    assert len(out) == 9
    for r in out:
        want = [(b or "", c or "") for a, _, b, c in sorted((t for t in turns if t[0] == r["conv_id"]), key=lambda t: (t[1], t[2] or "", t[3] or ""))]
        assert chat.parse(r["formatted"]) == want
        assert [chat.unescape(r["formatted"][s["start"]:s["end"]]) for s in r["loss_spans"]] == [t for role, t in want if role == "assistant" and t]
        assert len(r["ids"]) == len(r["loss_mask"])
    assert chat.format_conversations(frame.limit(0), tokenizer_file).count() == 0


def test_main_text_leaves_the_frame_out(spark):
    story = "This is the story of a river that ran through the town and of those who lived on it for many years."
    page = f"""<html><head><title>No</title><style>p > a</style></head><body class="with-sidebar"><header>Site</header><nav><ul><li>Home</ul></nav>
    <div class="cookie-notice">We use cookies</div><article><h1>A &amp; B</h1><p>{story}<p>Short&nbsp; one.<br>More</p><script>if (a < b) "</p>"</script>
    <form>Your mail <input></form><p>{story} <a href="x">link</a></article><aside>{story}</aside><div id="comments"><p>{story}</div><footer>&copy; {story}</footer>"""
    want = f"A & B\n{story}\nShort one. More\n{story} link"
    frame = spark.createDataFrame([(page,), (None,), ("",), ("<p",), ("<nav>only a menu</nav>",)], "html string")
    assert [r[0] for r in frame.select(main_text.extract_main_text(F.col("html"))).collect()] == [want, "", "", "", ""]


def test_main_text_keeps_what_layout_names_surround():
    story = "This is the story of a river that ran through the town and of those who lived on it for many years."
    for page in (f'<div class="site has-sidebar"><p>{story}</div>', f'<article class="post no-comments"><p>{story}</article>',
                 f'<div id="page-with-nav"><nav>Home</nav><p>{story}</div>', f"<form><div><p>{story}</div><footer>Imprint</footer></form>",
                 f'<div class="sidebar"><article><p>{story}</article></div><div id="comments"><p>{story}</div>',
                 f'<main><form><article><p>{story}</article></form></main><div class="related-posts"><article>Read on</article></div>'):
        assert main_text.main_text(page) == story


def test_main_text_keeps_linked_headlines_of_an_article():
    story = "This is the story of a river that ran through the town and of those who lived on it for many years."
    menu = "<ul><li><a href=/>Home</a><li><a href=/a>About</a></ul>"
    links = "".join(f"<p><a href=/{i}>Another story</a>" for i in range(5))
    page = f"{menu}<article><h1><a href=/1>A river</a></h1><p>By Jo<p>{story}<p><a href=/2>The map of the river</a><p>{story}{links}</article>"
    assert main_text.main_text(page) == f"A river\nBy Jo\n{story}\nThe map of the river\n{story}"


def test_archives_round_trip(spark, scratch_dir):
    payloads = ["<p>one</p>", "", None, "<p>one</p>", "WARC/1.1\r\nWARC-Type: response\r\n\r\n", "é\r\n\r\n", "<p>one</p>"]
    pages = spark.createDataFrame([(i, f"https://www.Example.org/{i % 3}#x" if i != 5 else None, p) for i, p in enumerate(payloads)],
                                  "page_id long, url string, payload string").withColumn("captured", F.timestamp_seconds(F.lit(1_700_000_000) - F.col("page_id")))
    capture = web_archive.write_archives(pages.repartition(3), scratch_dir + "/archive")
    records = web_archive.read_archives(spark, scratch_dir + "/archive", capture)
    got = {r["page_id"]: r for r in records.collect()}
    assert len(got) == len(payloads)
    for i, p in enumerate(payloads):
        raw, first = (p or "").encode(), [x or "" for x in payloads].index(p or "")
        assert got[i]["payload_digest"] == base64.b32encode(hashlib.sha1(raw).digest()).decode() and got[i]["payload_bytes"] == len(raw)
        assert (got[i]["record_type"], got[i]["refers_to"]) == (("response", None) if first == i else ("revisit", first))
        assert got[i]["payload"] == ((p or "") if first == i else None)
    history = [(r["url_key"], r["captured"]) for r in web_archive.capture_histories(records).collect()]
    assert history == sorted(history) and len(history) == len(payloads)
    assert web_archive.capture_histories(records.limit(0)).count() == 0


def test_losers_tree_merges_any_runs():
    rng = random.Random(9)
    for k in range(9):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(12))) for _ in range(k)]
        assert list(web_archive.merge_runs(runs)) == sorted(x for r in runs for x in r)
        assert Counter(web_archive.merge_runs(runs)) == Counter(x for r in runs for x in r)


@pytest.mark.parametrize("run", [" " * 3_000_000, "\n" * 3_000_000, " \n\t\u3000" * 750_000])
def test_encoder_takes_very_long_white_space(tokenizer_file, run):
    encoder, plain = TextEncoder(tokenizer_file), Tokenizer.from_file(tokenizer_file)
    for text in (f"a{run}word x", f"{run}\x1cword{run}"):
        assert encoder.encode(text).tolist() == plain.encode(text, add_special_tokens=False).ids


def test_rules_are_found_behind_a_tempting_imprecise_one(spark):
    """Made up: long words go with most junk but also with good texts; only symbols tell junk apart."""
    rows = [(bad, i % 3 == 0, (9.0 if bad or i % 5 == 0 else 4.0, 0.5 if bad and i % 2 else 0.0, 0.0, 0.0, 0.0, 100.0))
            for i in range(3000) for bad in [i % 20 < 2]]
    schema = "reject boolean, prune boolean, rates struct<" + ",".join(f"{n}:double" for n in quality_rules.RATES) + ">"
    labelled = spark.createDataFrame(rows, schema).checkpoint()
    rules = quality_rules.learn_rules(labelled)
    caught = labelled.where(~quality_rules.keep_expression(rules, F.col("rates")))
    assert caught.where("reject").count() == 150 and caught.where("not reject").isEmpty()


def test_articles_in_unlisted_languages_stay():
    """The texts are made up; no language of theirs has listed stop words."""
    links = "<ul>" + "".join(f'<li><a href="/{i}">Strona numer {i} w naszym serwisie</a></li>' for i in range(30)) + "</ul>"
    polish = "Wczoraj wieczorem mieszkańcy miasteczka zebrali się przy moście, żeby zobaczyć, jak rzeka powoli opada po trzech dniach deszczu."
    japanese = "昨日の夕方、町の人々は橋のそばに集まり、川の水がゆっくりと引いていく様子を静かに見守っていた。" * 3
    for text in (polish, japanese):
        page = f"<html><body>{links}<div>{text}</div><div>{text}</div>{links}</body></html>"
        assert main_text.main_text(page) == f"{text}\n{text}"


def test_a_quote_in_an_unquoted_value_hides_nothing():
    assert main_text.main_text("<p title=it's>The first of them.</p><p>That's the second.</p><p title='a>b'>Third.</p>") == "The first of them.\nThat's the second.\nThird."


def test_unclosed_tags_take_linear_time():
    start = time.perf_counter()
    main_text.main_text("<b>x" * 20_000 + "</i>" * 20_000)
    assert time.perf_counter() - start < 5


def test_a_frequent_key_meets_its_group_in_many_tasks(spark):
    rows = spark.range(6000).select(F.when(F.col("id") < 5000, F.lit(1)).otherwise(F.col("id")).alias("key"), "id")
    rows = rows.union(spark.createDataFrame([(None, 1), (7, None)], "key long, id long"))
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = columns.beside_group(rows, "key", "id", least=F.min("id")).withColumn("task", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    assert sorted((r["key"], r["id"] or 0, r["least"] or 0) for r in found) == sorted([(1, i, 0) for i in range(5000)] + [(i, i, i) for i in range(5000, 6000)] + [(7, 0, 0)])
    assert max(Counter(r["task"] for r in found if r["key"] == 1).values()) < 2000


def test_items_that_share_a_passage_give_one_row_per_place(spark):
    passage = "one two three four five six seven eight nine ten"
    items = spark.createDataFrame([(i, passage) for i in range(300)] + [(None, "alone here")], "item_id long, text string")
    assert sorted(len(r["items"]) for r in decontamination.benchmark_windows(items, 10).collect()) == [0, 300]
    docs = spark.createDataFrame([(1, f"so {passage} on"), (2, "all alone here"), (3, "clean")], "doc_id long, text string")
    got = {r["doc_id"]: (r["n_hit"], r["item_ids"]) for r in decontamination.find_contamination(docs, items).collect()}
    assert got == {1: (10, list(range(300))), 2: (2, []), 3: (0, [])}
