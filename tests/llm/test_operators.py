"""Every operator on small rows that the tests build, odd rows included. All texts, chats, names and
numbers are made up for the tests."""

import random
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from forumkit.llm import chat, exchange, html, language, leaks, mixing, nearest, pii, repeats, sharding, shingles, similar
from forumkit.llm.components import connected_components

COLUMNS = "doc_id long, text string, lang string, source string, size int, shard int"
WORDS = [f"w{i}" for i in range(40)]


def made_up_texts(n: int, seed: int) -> list[str]:
    """Random texts, some of them edited copies of earlier ones."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        if out and rng.random() < 0.5:
            words = rng.choice(out).split(" ")
            for _ in range(rng.randint(0, 3)):
                words[rng.randrange(len(words))] = rng.choice(WORDS)
        else:
            words = [rng.choice(WORDS) for _ in range(rng.randint(1, 60))]
        out.append(" ".join(words))
    return out


@pytest.fixture(scope="module")
def docs(spark):
    texts = [*made_up_texts(120, 1), None, "", "   ", "a", "a", "É ß 漢字", "x" * 5000]
    rows = [(i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 1, 2) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[3], (None, texts[5], None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], COLUMNS)


def test_chat_keeps_maximal_conversations(spark):
    said = [("user", "hi"), ("assistant", "hello <|im_end|>"), ("user", None), (None, "bye")]
    rows = [(c, t, *said[t], 0) for c, n in ((1, 1), (2, 3), (3, 4), (4, 4), (5, 2)) for t in range(n)]
    rows += [(5, 2, "user", "other", 0), rows[0], (None, 0, "user", "lost", 0), (6, None, "user", "hi!", 0)]
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, copies int")
    got = {r["conv_id"]: r for r in chat.render_conversations(table).collect()}
    assert {k: (r["turns"], r["copies"]) for k, r in got.items()} == {3: (4, 2), 5: (3, 1), 6: (1, 1)}
    turns = re.findall(r"<\|im_start\|>(.*)\n([\s\S]*?)<\|im_end\|>\n", got[3]["text"])
    assert [(role, re.sub(r"<\\(\\*)\|", r"<\1|", text)) for role, text in turns] == [
        (role or "unknown", text or "") for role, text in said]
    assert chat.render_conversations(table.limit(0)).count() == 0


def test_mix_reaches_targets(docs, nothing):
    rows = mixing.mix_sources(docs).select("doc.doc_id", "doc.text", "doc.source", "size", "target", "copies").collect()
    assert len(rows) == docs.count()
    assert all(r["size"] == len(re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")) and r["copies"] <= 2 for r in rows)
    taken, target = {}, {}
    for r in rows:
        taken[r["source"]] = taken.get(r["source"], 0) + r["size"] * r["copies"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(1.5 * sum(r["size"] for r in rows))
    assert all(abs(taken[s] - target[s]) <= 61 for s in taken)
    assert mixing.mix_sources(nothing).count() == 0


def test_target_limits_are_shared_by_weight(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 100), (None, 100)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(sizes, (3, 1, 2), 1.5, 2).collect()}
    assert got == pytest.approx({"a": 20, "b": 295 / 3, None: 590 / 3})


def test_language_of_held_out_texts(spark, nothing):
    rng = random.Random(2)
    parts = {"en": "th he in er an re".split(), "fr": "ou é on ai eu qu".split()}
    rows = [(i, " ".join("".join(rng.choices(parts[lang], k=3)) for _ in range(30)), lang)
            for i in range(80) for lang in [("en", "fr")[i % 2]]]
    table = spark.createDataFrame([*rows, (90, None, "en"), (91, "12 !", "fr"), (None, "thean", None)],
                                  "doc_id long, text string, lang string")
    got = language.identify_languages(table).select("doc.*", "held_out", "lang_pred", "score").collect()
    held = [r for r in got if r["held_out"] and r["text"] and r["text"] != "12 !"]
    assert len(held) > 10 and all(r["lang"] == r["lang_pred"] for r in held)
    assert all(r["lang_pred"] == "und" and r["score"] == 0 for r in got if r["doc_id"] in (90, 91))
    assert language.identify_languages(nothing).count() == 0


def test_leaks_found_with_other_values_and_clean_texts_left(spark):
    item = "A train leaves Paris at noon and travels 120 km to meet Anna who waits 3 hours for it."
    bench = spark.createDataFrame([(7, item), (7, item), (8, None), (9, "")], "item_id long, text string")
    changed = item.replace("120", "95").replace("Anna", "Otto").replace("Paris", "Rome")
    mixed_up = "He said that Anna met 3 people and " + item.replace("travels", "goes slowly some").replace("waits", "is")
    rows = [(1, "So: " + item.upper()), (2, changed), (3, None), (4, ""), (5, "A train leaves the town at noon."), (6, mixed_up)]
    found = leaks.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), bench)
    assert sorted((r["doc"]["doc_id"], r["item_id"], r["other_values"]) for r in found.collect()) == [(1, 7, False), (2, 7, True)]


def test_a_large_benchmark_takes_several_passes(spark, monkeypatch):
    rng = random.Random(4)
    items = [(i, " ".join("".join(rng.choices("etaoins", k=6)) for _ in range(12))) for i in range(30)]
    bench = spark.createDataFrame(items, "item_id long, text string")
    texts = spark.createDataFrame([(i, f"{t} and {items[i - 1][1]}" if i % 3 else None) for i, t in items]
                                  + [(99, "Nothing of it is here.")], "doc_id long, text string")
    expected = sorted((i, j) for i, _ in items if i % 3 for j in (i, items[i - 1][0]))
    monkeypatch.setattr(leaks, "PASS_WORDS", 150)
    assert len(list(leaks._passes(bench))) == 4
    assert sorted((r["doc"]["doc_id"], r["item_id"]) for r in leaks.find_leaks(texts, bench).collect()) == expected
    assert sorted(r["doc_id"] for r in leaks.without_leaks(texts, bench).collect()) == [*range(0, 30, 3), 99]


@pytest.mark.parametrize("item", ["What is 12 + 7 * 3 - 4 + 9 + 6", "The mean of 3.5, 4.25, 7.5 and 1,200 is what we want."])
def test_leaks_with_rows_of_numbers(item):
    for text in (item, f"1 2 3 4 5 6 7 8. {item} 5 6 7"):
        assert [x[:3] for x in leaks.Templates([(1, item)]).leaks(text)] == [(1, 1.0, False)]
    assert leaks.Templates([(1, item)]).leaks("1 2 3 4 5 6 7 8 9") == []


def test_leaks_with_other_names_at_sentence_starts():
    item = "Anna has 3 apples. Ben gives Anna 4 more apples. How many apples does Anna have now?"
    found = leaks.Templates([(1, item)]).leaks(item.replace("Anna", "Zoe").replace("Ben", "Tom"))
    assert [x[:3] for x in found] == [(1, 1.0, True)]


@pytest.mark.parametrize("item,changed", [
    ("A car drives 60 km in 1 hour. How far does it get in 5 hours if it never stops?",
     "A car drives 90 km in 2 hours. How far does it get in 1 hour if it never stops?"),
    ("The pen costs 1 dollar and the red book on the table costs 7 dollars.", "The pen costs 3 dollars and the red book on the table costs 9 dollars."),
    ("Der Zug fährt 3 Stunden und hält dann 1 Minute in der Stadt am See.", "Der Zug fährt 1 Stunde und hält dann 5 Minuten in der Stadt am See.")])
def test_leaks_with_units_in_other_forms(item, changed):
    assert [x[:3] for x in leaks.Templates([(1, item)]).leaks(changed)] == [(1, 1.0, True)]


def test_short_items_are_certain_only_with_distinctive_words():
    items = [(1, "Yes"), (2, "42"), (3, "Photosynthesis requires chlorophyll"), (4, "Paris Rome 7 Oslo Bern Kyiv")]
    find = leaks.Templates(items).leaks
    assert find("He said yes to 43 people from Lima Quito 8 Cairo Accra Dakar.") == [(1, 1.0, False, False)]
    assert find("Is it 42?") == [(2, 1.0, False, False)]
    assert find("Photosynthesis requires chlorophyll.") == [(3, 1.0, False, True)]
    assert find("From Paris, Rome, 7, Oslo, Bern, Kyiv.") == [(4, 1.0, False, True)]


def test_pipeline_keeps_texts_with_uncertain_leaks(spark, tmp_path):
    spark.createDataFrame([(1, "Yes"), (2, "Photosynthesis requires chlorophyll")], "item_id long, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    texts = spark.createDataFrame([("Oh yes.",), ("So photosynthesis requires chlorophyll.",), (None,)], "text string")
    kept = corpus_pipeline.without_benchmark_leaks(spark, texts, str(tmp_path)).collect()
    assert {r["text"] for r in kept} == {"Oh yes.", None}


def test_repeats_equal_brute_force(docs, nothing):
    got = {r["doc_id"]: r for r in repeats.remove_repeats(docs.where("doc_id is not null")).collect()}
    seen: set[bytes] = set()
    for doc, text in sorted({(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect() if r["doc_id"] is not None}):
        gone = bytearray(len(text))
        strings = [text[i:i + 50] for i in range(len(text) - 49)]
        for i, s in enumerate(strings):
            if s in seen:
                gone[i:i + 50] = b"\1" * 50
        seen.update(strings)
        assert got[doc]["kept"] == bytes(c for c, g in zip(text, gone) if not g)
        assert sum(s["end"] - s["first"] for s in got[doc]["spans"]) == sum(gone)
    assert repeats.remove_repeats(nothing).count() == 0


@pytest.mark.parametrize("chunk_bytes", [exchange.CHUNK_BYTES, 40])
def test_chunks_without_keys(spark, monkeypatch, chunk_bytes):
    monkeypatch.setattr(exchange, "CHUNK_BYTES", chunk_bytes)
    short = [(1, None), (2, ""), (3, " "), (4, "short"), (5, "short")]
    long = [(6, "x y " * 30), (7, "x y " * 30)]
    for rows in (short[:3], short, short + long):
        table = spark.createDataFrame(rows, "doc_id long, text string")
        kept = {r["doc_id"]: r["kept"].decode() for r in repeats.remove_repeats(table).collect()}
        assert kept == {**{d: t or "" for d, t in rows}, **({7: ""} if len(rows) > 5 else {})}
        groups = {r["doc_id"]: r["component_id"] for r in similar.similar_groups(table).collect()}
        assert groups == {d: {5: 4, 7: 6}.get(d, d) for d, _ in rows}


def test_nearest_equals_brute_force(spark):
    rng = np.random.default_rng(4)
    vectors = [v.tolist() for v in rng.standard_normal((300, 24))]
    vectors[10:20] = [vectors[9]] * 10
    odd = [None, [0.0] * 24, [float("nan")] * 24, [None] * 24, [float("inf")] * 24]
    table = spark.createDataFrame([*enumerate(vectors), *((1000 + i, v) for i, v in enumerate(odd)), (0, vectors[0])],
                                  "vec_id long, embedding array<double>")
    got = {}
    for r in nearest.nearest(table, F.col("vec_id") % 9 == 0, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((r["vec_id"], pytest.approx(r["score"])))
    every = np.array(vectors)
    for q in range(0, 300, 9):
        distance = np.sqrt(((every - every[q]) ** 2).sum(1))
        assert [(i, distance[i]) for i in np.lexsort((np.arange(300), distance)) if i != q][:5] == got[q]
    assert set(got) == set(range(0, 300, 9))
    assert nearest.nearest(table.limit(0), F.lit(True)).count() == 0


def test_surrogates_are_consistent_and_distinct(spark, nothing):
    # These people, numbers and secrets are made up.
    rows = [(1, "Mail ann@x.org or +1 (017) 555-7713. Mrs. Ada Stone, 1.2.3.4."), (2, "ANN@x.org, bob@x.org; Ms Ada Stone"),
            (3, None), (4, ""), (5, "Version 1.2.3 of 2015-03-04 costs 100000."), (6, "4539578763621486 " + "ab12" * 10)]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in pii.replace_entities(table, "key").select("doc.doc_id", "text").collect()}
    first, second = got[1].split(" "), got[2].split(" ")
    assert first[1] + "," == second[0] != second[1].replace(";", ",")
    assert re.fullmatch(r"Mail \S+@\S+ or \+1 \(\d{3}\) \d{3}-\d{4}\. Mrs\. [A-Z]\w+ [A-Z]\w+, (\d+\.){4}", got[1])
    assert got[1].split("Mrs. ")[1].split(",")[0] == got[2].split("Ms ")[1] != "Ada Stone"
    assert (got[3], got[4], got[5]) == (None, "", rows[4][1])
    assert re.fullmatch(r"4\d{15} [0-9a-f]{40}", got[6]) and got[6] != rows[5][1]
    assert pii.replace_entities(nothing, "key").count() == 0


def test_surrogates_for_national_formats(spark):
    # These account and phone numbers are made up.
    values = ["DE89370400440532013000", "DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "FR1420041010050500013M02606",
              "NL91ABNA0417164300", "NO93 8601 1117 947", "06 12 34 56 78", "030 12345678", "555.123.4567", "0171/2345678",
              "(030) 123456", "020 7946 0958", "0612345678"]
    clean = ["01.02.2015 12:30", "03-04-2015 100", "in 0.25 of 1000", "0000012345", "1.234.567", "AB12 has 100"]
    table = spark.createDataFrame(list(enumerate(f"Use {v} now." for v in values + clean)), "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in pii.replace_entities(table, "key").select("doc.doc_id", "text").collect()}
    for i, v in enumerate(values):
        assert re.sub(r"[^\W_]", "x", got[i][4:-5]) == re.sub(r"[^\W_]", "x", v)
        assert sum(a != b for a, b in zip(got[i][4:-5], v)) > 4 and got[i][-6] != " "
    assert [got[len(values) + i] for i in range(len(clean))] == [f"Use {v} now." for v in clean]


def test_labelled_secrets_tokens_and_key_blocks(spark):
    # These secrets are made up.
    key = "\n".join(["MIIEow" + "aB3/+9xZ" * 7] * 3)
    values = ["hunter22", "s3cr3t-Value!", "k9-0f3a", "hdr1hdr2hdr3.cGF5bG9hZDEy.c2lnbmF0dXJl_1", f"\n{key}\n", "z1" * 3000]
    frames = ['password={}', 'DB_PASSWORD: "{}", next', "https://x.org/?api_key={}&page=2", "Bearer eyJ{} ok",
              "-----BEGIN RSA PRIVATE KEY-----{}-----END RSA PRIVATE KEY-----", "pwd={} end"]
    clean = ["Your password: please choose one.", "A password = os.environ", "-----BEGIN PRIVATE KEY-----", "eyJust a word"]
    texts = [f.format(v) for f, v in zip(frames, values, strict=True)] + clean + ["password=hunter22;"]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    got = {r["doc_id"]: r["text"] for r in pii.replace_entities(table, "key").select("doc.doc_id", "text").collect()}
    for i, (frame, value) in enumerate(zip(frames, values, strict=True)):
        before, after = frame.split("{}")
        new = got[i].removeprefix(before).removesuffix(after)
        assert got[i] == before + new + after and new != value
        assert re.sub("[A-Za-z]", "x", re.sub(r"\d", "0", new)) == re.sub("[A-Za-z]", "x", re.sub(r"\d", "0", value))
    assert [got[len(values) + i] for i in range(len(clean))] == clean
    assert got[len(texts) - 1] == got[0] + ";"


def test_names_keep_their_surrogates_within_a_text(spark):
    # These people are made up.
    rows = [(1, "Mr John Smith came. John Smith said that Smith's car and Mr Smith were late; Smithson was not."),
            (2, "John Smith has no title here."), (3, "Mrs Ada Stone-Hill met Ada Stone.")]
    table = spark.createDataFrame(rows, "doc_id int, text string")
    got = {r["doc_id"]: r for r in pii.replace_entities(table, "key").select("doc.doc_id", "text", "n_replaced").collect()}
    first, last = got[1]["text"].split(" ")[1:3]
    assert "John" != first != last != "Smith"
    assert got[1]["text"] == re.sub(r"\bSmith\b", last, rows[0][1].replace("John", first))
    ada, stone, hill = re.match(r"Mrs (\w+) (\w+)-(\w+) met", got[3]["text"]).groups()
    assert got[3]["text"] == f"Mrs {ada} {stone}-{hill} met {ada} {stone}."
    assert (got[1]["n_replaced"], got[2]["text"], got[3]["n_replaced"]) == (4, rows[1][1], 2)


def test_shards_are_even_and_keep_equal_texts_together(docs, nothing):
    rows = sharding.shard_documents(docs.where("doc_id < 120"), 4).select("doc.text", "size", "shard").collect()
    sizes, where = [0] * 4, {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        assert where.setdefault(r["text"], r["shard"]) == r["shard"]
    assert max(sizes) - min(sizes) <= max(r["size"] for r in rows)
    assert sharding.shard_documents(docs, 4).count() == docs.count()
    assert sharding.shard_documents(nothing).count() == 0


def test_sharding_starts_no_python_workers(spark, monkeypatch):
    monkeypatch.setattr(spark.sparkContext, "pythonExec", "/no/such/python")
    docs = spark.range(50).select(F.col("id").alias("doc_id"), F.concat(F.lit("text "), F.col("id") % 20).alias("text"))
    assert sharding.shard_documents(docs, 4).select("shard").distinct().count() == 4
    assert sharding.shard_documents(docs.limit(0), 4).count() == 0


def test_best_fit_takes_the_tightest_bin():
    rng = random.Random(3)
    items = [(i, rng.randint(1, 60)) for i in range(3000)]
    room: list[int] = []
    want = {}
    for key, size in sorted(items, key=lambda x: (-x[1], x[0])):
        fits = [(r, i) for i, r in enumerate(room) if r >= size]
        i = min(fits)[1] if fits else len(room)
        room[i:i + 1] = [(room[i] if fits else 100) - size]
        want[key] = i
    assert sharding.pack(items, 100) == want


def test_page_text_leaves_out_what_surrounds_the_article():
    page = """<html><head><title>T</title><style>p{}</style></head><body><header>Site</header><nav><a href=x>Home</a></nav>
        <div class="cookie-notice">We use cookies.</div><article><h1>A  &amp; B</h1><p>First<br>part <b>bold</b>
        <p>Second.<script>var a = "</p>";</script></article><aside>Side</aside><form>Name<input></form>
        <section id="comments"><p>Great article!</p></section><footer>&copy; me</footer>"""
    assert html.main_text(page) == "A & B\nFirst part bold\nSecond."
    assert html.main_text(None) == html.main_text("") == ""


@pytest.mark.parametrize("wrap", [
    '<div class="content-sidebar-wrap"><main>{}</main><aside>Side</aside></div>', '<div class="has-sidebar">{}</div>',
    '<form id="aspnetForm"><div class="nav">Home</div>{}<div class="comments"><p>Nice, thank you all for this.</p></div></form>',
    '<div class="has-sidebar"><article>{}</article><div class="related"><article><a href=x>More</a></article></div></div>'])
def test_page_text_inside_marked_wrappers(wrap):
    lines = ["A heading of some length for the whole article", *(f"Part {i} has a few words that say something. " * 4 for i in range(4))]
    page = wrap.format("".join(f"<p>{x}</p>" for x in lines))
    assert html.main_text(f"<body><header>Site</header>{page}<footer>Me</footer>") == "\n".join(x.strip() for x in lines)


def test_page_text_leaves_out_long_comments():
    said = "<p>" + "I think so too, and so does everyone here. " * 5 + "</p>"
    text = "This is what the page is about, in a few sentences. " * 6
    for comment in (said, f'<article class="comment">{said}</article>'):
        page = f'<div class="has-sidebar"><p>{text}</p><div id="comments">{comment * 8}</div></div>'
        assert html.main_text(page) == text.strip()


def test_page_text_keeps_formulas():
    formula = ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation>x=2 in TeX</annotation>"
               "<annotation-xml><apply><eq/><ci>x</ci></apply></annotation-xml></semantics></math>")
    page = f"<article><p>So {formula} is what holds.</p><p>Next <math><annotation>open<p>Last</p></article>"
    assert html.main_text(page) == "So x=2 is what holds.\nNext\nLast"


def test_least_cut_equals_brute_force():
    rng = random.Random(5)
    for _ in range(200):
        n = rng.randint(1, 7)
        a, b = [rng.random() * 3 for _ in range(n)], [rng.random() * 3 for _ in range(n)]
        edges = [(i, j, rng.random()) for i in range(n) for j in range(i) if rng.random() < 0.6]

        def cost(label):
            return sum(x if k else y for x, y, k in zip(a, b, label)) + sum(w for i, j, w in edges if label[i] != label[j])
        best = min(cost([bool(m >> i & 1) for i in range(n)]) for m in range(1 << n))
        assert cost(html.least_cut(a, b, edges)) == pytest.approx(best)


def test_similar_groups_equal_brute_force(docs, nothing):
    table = docs.where("doc_id is not null")
    sets = {}
    for r in table.collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", r["text"] or "")
        k = min(5, len(words))
        sets[r["doc_id"]] = {tuple(words[i:i + k]) for i in range(len(words) - k + 1)} if k else set()
    group = {d: d for d in sets}
    changed = True
    while changed:
        changed = False
        for x, s in sets.items():
            for y, t in sets.items():
                if group[x] > group[y] and 100 * len(s & t) >= 75 * len(s | t) > 0:
                    group[x], changed = group[y], True
    got = similar.similar_groups(table).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {d: (len(sets[d]), group[d]) for d in sets}
    assert len(got) == table.count() and len(set(group.values())) < len(sets) - 20
    assert similar.one_of_each_group(docs).count() == len(set(group.values()))
    assert similar.similar_groups(nothing).count() == 0


def test_large_groups_are_compared_in_blocks(spark, docs, monkeypatch):
    table = docs.where("doc_id is not null")
    whole = sorted(map(tuple, similar.similar_groups(table).collect()))
    monkeypatch.setattr(similar, "BLOCK_SETS", 5)
    assert sorted(map(tuple, similar.similar_groups(table).collect())) == whole


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 101), (7, 7)], "a long, b long")
    got = dict(map(tuple, connected_components(links).collect()))
    assert got == {**{i: 0 for i in range(61)}, 100: 100, 101: 100}


def test_words_longer_than_a_slice(monkeypatch):
    texts = ["x" * 45 + " b", "漢" * 30, "a bc  " * 9, "ab" * 8, " " * 40 + "a", "a" * 8 + " " + "b" * 8]
    whole = [shingles.word_hashes(np.frombuffer(t.encode(), np.uint8)) for t in texts]
    monkeypatch.setattr(shingles, "SLICE_BYTES", 8)
    for text, expected in zip(texts, whole, strict=True):
        assert len(expected) == len(text.split())
        assert shingles.word_hashes(np.frombuffer(text.encode(), np.uint8)).tolist() == expected.tolist()


@pytest.mark.parametrize("size", [1e20, 1e-20])
def test_nearest_of_large_and_small_vectors(spark, size):
    every = np.random.default_rng(2).standard_normal((60, 8)).astype(np.float32) * np.float32(size)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(every)], "vec_id long, embedding array<float>")
    got = nearest.nearest(table, F.col("vec_id") == 0, 7).orderBy("rank").collect()
    distance = np.sqrt(((every.astype(float) - every[0]) ** 2).sum(1))
    assert [r["vec_id"] for r in got] == [i for i in np.argsort(distance) if i][:7]


def test_profiles_of_rare_letters_and_long_texts(monkeypatch):
    assert language.profile("\U00020020") is not None and language.profile("12 !") is None
    text = "So it is -- as ever - 12  words long. " * 3
    whole = language.profile(text)
    monkeypatch.setattr(language, "SLICE_CHARS", 7)
    assert language.profile(text) == pytest.approx(whole, abs=1e-6)


def test_long_runs_of_every_pattern(spark):
    # Made-up text in the form of addresses, numbers and names, far longer than any real one.
    runs = ["a@" + "b." * 5000, "a." * 5000 + "@b.org", "1.2." * 5000, "ab12" * 5000, "DE12 " + "1234 " * 5000, "+1 " + "12 " * 9000,
            "0" + "12 " * 9000, "1" * 30000, "Mr John " + "John " * 9000, "Mr " * 9000 + "A", "Mr" + " John" * 5000 + "-" * 5000,
            "password=" * 5000, "pwd:" + "a1," * 9000, "eyJ" * 9000, "eyJabcdef" + "-." * 9000, "-----BEGIN PRIVATE KEY-----" * 3000]
    table = spark.createDataFrame(list(enumerate(runs)), "doc_id int, text string")
    got = pii.replace_entities(table, "key").select("text").collect()
    assert len(got) == len(runs) and not any("John" in r["text"] for r in got)


@pytest.mark.parametrize("part", ['<section id="discussion"><h2>Discussion</h2>{}</section>', '<div class="menu">{}</div>',
                                  '<p class="social-insects">{}'])
def test_page_text_keeps_sections_with_doubtful_names(part):
    page = "<article><p>This is an article.</p>" + part.format("<p>Soup of the day with bread.</p>") + '<p>The end.</p>{}</article>'
    assert "Soup of the day with bread.\nThe end." in html.main_text(page)
    rest = '<div class="sidebar">More of us.</div><div class="comments"><p>Great!</p></div><div class="menu"><a href=x>Home</a></div>'
    assert html.main_text(page.format(rest)) == html.main_text(page.format(""))


def test_page_with_many_open_elements():
    page = "".join(f'<div class="ad"><b>Word {i}' for i in range(8000))
    begin = time.perf_counter()
    html.main_text(page)
    assert time.perf_counter() - begin < 2


def test_one_of_each_group_keeps_all_columns(spark):
    table = spark.createDataFrame([(1, "a b", 5, 6), (2, "a b", 7, 8)], "doc_id long, text string, _row int, row int")
    assert [tuple(r) for r in similar.one_of_each_group(table).collect()] == [(1, "a b", 5, 6)]
