"""Corpus operators over small tables made up for the tests, against brute force."""

from __future__ import annotations

import collections
import random
import re
import zlib

import pytest
from tokenizers import Tokenizer

from stresslens.llm.decontamination import Pattern, find_leaks
from stresslens.llm.jaccard_join import similar_groups
from stresslens.llm.line_dedup import drop_recurring_lines
from stresslens.llm.packed_ids import document_digests, write_packed_ids
from stresslens.llm.packing import pack_documents
from stresslens.llm.page_text import extract_pages, main_text, parse
from stresslens.llm.quality_classifier import keep_good_texts, score_quality, train_quality_model
from stresslens.llm.quality_rules import apply_rules, train_line_model
from stresslens.llm.repeated_spans import cut_repeats
from stresslens.llm.token_counts import count_tokens, piece_model_path
from stresslens.llm.tokenizing import tokenizer_path
from stresslens.session import new_run_dir

# The extra columns have names that operators use for results of their own
SCHEMA = "doc_id long, text string, source string, score string, n_words int, line string"
WORDS = [a + b for a in "ka lo mi ten sur vo".split() for b in "ra li po nex dum".split()]


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice(WORDS) + rng.choice(WORDS) for _ in range(n))


def documents(spark, texts):
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, None, None, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def texts():
    """Prose with copies, near copies, empty, NULL and one very long text."""
    rng = random.Random(5)
    base = [prose(rng, rng.randint(1, 120)) for _ in range(40)]
    near = []
    for k in range(30):
        words = base[k % 3].split() + base[9].split()
        words[rng.randrange(len(words))] = f"edit{k}"
        near.append(" ".join(words))
    return [*base, *base[:5], *near, near[0], None, "", " \n", "one", "one", "Two words", "two  WORDS", prose(rng, 8000)]


def test_near_copy_groups_equal_brute_force(spark, texts):
    rows = similar_groups(spark, documents(spark, texts), words=3, percent=90).collect()
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set())
    group = list(range(len(sets)))
    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    assert sorted(map(tuple, rows)) == [(i, len(s), group[i]) for i, s in enumerate(sets)]


def test_repeated_spans_equal_brute_force(spark, texts):
    length = 40
    rows = {r["doc_id"]: r for r in cut_repeats(spark, documents(spark, texts), length).collect()}
    seen = set()
    for i, t in enumerate(texts):
        data = (t or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - length + 1):
            if (string := data[k : k + length]) in seen:
                gone[k : k + length] = b"\x01" * length
            seen.add(string)
        kept = bytes(b for b, g in zip(data, gone) if not g)
        assert (bytes(rows[i]["kept"]), rows[i]["n_bytes"], rows[i]["n_removed"], rows[i]["n_spans"]) == \
            (kept, len(data), sum(gone), len(re.findall(b"\x01+", bytes(gone))))


def test_repeated_rows_are_one_document(spark):
    rng = random.Random(6)
    a, b, c = (prose(rng, 30) for _ in range(3))
    rows = [(1, a), (1, a), (2, a + c), (None, b), (3, b), (4, None), (4, None), (5, c), (5, b + "tail")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = collections.Counter((r["doc_id"], bytes(r["kept"]).decode()) for r in cut_repeats(spark, docs, 40).collect())
    assert kept == collections.Counter([(1, a), (1, a), (2, c), (None, b), (3, ""), (4, ""), (4, ""), (5, ""), (5, "tail")])


def test_packed_ids_and_sequences_hold_every_token(spark, texts):
    library = Tokenizer.from_file(tokenizer_path())
    ids = [e.ids for e in library.encode_batch([t or "" for t in texts], add_special_tokens=False)]
    crc = lambda x: zlib.crc32(b"".join(i.to_bytes(4, "little") for i in x))
    path = new_run_dir(spark, "test-ids")
    write_packed_ids(documents(spark, texts), path, tokenizer_path(), end_id=2)
    start = 0
    for row, own in zip(sorted(document_digests(spark, path).collect()), ids, strict=True):
        assert tuple(row)[1:] == (start, len(own) + 1, crc([*own, 2]))
        start += len(own) + 1

    pieces = pack_documents(spark, documents(spark, texts), tokenizer_path(), end_id=1, sequence_length=64, slots=4).collect()
    of_doc, of_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        of_doc[p["doc_id"]].append(p)
        of_sequence[p["sequence_id"]].append((p["offset"], p["length"], p["doc_id"]))
    for i, own in enumerate(ids):
        joined = b"".join(bytes(p["ids"]) for p in sorted(of_doc[i], key=lambda p: p["start"]))
        assert joined == b"".join(x.to_bytes(4, "little") for x in [*own, 1])
    for number, parts in of_sequence.items():
        end = 0
        for offset, length, _ in sorted(parts):
            assert offset == end
            end += length
        assert end == 64 or number == max(of_sequence)
    # Every queue stays within a slot or so of its share at any point
    source = {i: f"s{i % 3}" if i % 7 else "" for i in range(len(texts))}
    total = collections.Counter()
    for p in pieces:
        total[source[p["doc_id"]]] += p["length"]
    share = {s: n / sum(total.values()) for s, n in total.items()}
    served, half = collections.Counter(), max(of_sequence) // 2
    for number in range(half):
        for _, length, doc in of_sequence[number]:
            served[source[doc]] += length
    assert all(abs(served[s] - share[s] * half * 64) <= 2 * 16 for s in share)


def test_leaks_are_found_within_the_error_budget(spark):
    rng = random.Random(3)
    item = prose(rng, 20)
    changed = item[:30] + "x" + item[32:]
    docs = [f"{prose(rng, 50)} {item.upper()}\n{prose(rng, 9)}", f"ab {changed} cd", prose(rng, 80), item[: len(item) // 2], None, ""]
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["distance"] for r in find_leaks(documents(spark, docs), items, items_per_pass=2).collect()}
    assert found == {(0, 7): 0, (1, 7): 2}
    assert find_leaks(documents(spark, docs), items.limit(0)).count() == 0


def test_edit_distance_equals_dynamic_programming():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ("".join(rng.choice("abc") for _ in range(rng.randint(1, 12))) for _ in range(2))
        row = list(range(len(a) + 1))
        best = row[-1]
        for char in b:
            last, row[0] = row[0], 0
            for k in range(1, len(row)):
                last, row[k] = row[k], min(row[k] + 1, row[k - 1] + 1, last + (a[k - 1] != char))
            best = min(best, row[-1])
        assert Pattern(a, 0).distance(b) == best


def test_recurring_lines_go_and_copies_stay(spark):
    rng = random.Random(2)
    own = [prose(rng, 30) for _ in range(12)]
    notice = [f"Page {k} of {k + 3} was printed by order {k}7" for k in range(12)]
    pages = [f"{o}\n{n}\n" for o, n in zip(own, notice)]
    copies = [prose(rng, 25)] * 15
    docs = documents(spark, [*pages, *copies, None, "", own[0] + "\nonly here"])
    rows = sorted(drop_recurring_lines(spark, docs).collect())
    assert [r["text"] for r in rows] == [*(o + "\n" for o in own), *copies, None, "", own[0] + "\nonly here"]
    assert drop_recurring_lines(spark, docs).columns == docs.columns


def test_long_notices_go_from_short_documents(spark):
    rng = random.Random(3)
    own = [prose(rng, 6) for _ in range(12)]
    notice = f"{prose(rng, 30)}\n{prose(rng, 40)}"
    copy = "\n".join(prose(rng, 20) for _ in range(4))
    edited = [copy.replace(copy.split()[k], f"edit{'abcdefghijkl'[k - 5]}") for k in range(5, 17)]  # near copies
    docs = documents(spark, [*(f"{o}\n{notice}" for o in own), *[f"{copy}\n{notice}"] * 15, *edited, notice])
    assert [r["text"] for r in sorted(drop_recurring_lines(spark, docs).collect())] == [*own, *[copy] * 15, *edited, ""]


def test_lines_that_only_start_alike_stay(spark):
    rng = random.Random(6)
    own = [prose(rng, 20) for _ in range(12)]
    short = [f"There is no {prose(rng, 1)} way" for _ in own]
    notice = [f"Sent from the phone of {prose(rng, 1)} with kind regards" for _ in own]
    docs = documents(spark, ["\n".join(lines) for lines in zip(own, short, notice)])
    assert [r["text"] for r in sorted(drop_recurring_lines(spark, docs).collect())] == [f"{o}\n{s}" for o, s in zip(own, short)]


def test_rules_count_like_plain_python(spark, texts):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)], "doc_id long, quality int")
    docs = documents(spark, [*texts, "a b a b a b\n\na b\n a b\na b", "# * $\n| <x>"])
    for row in apply_rules(docs, train_line_model(docs, labels)).join(docs.select("doc_id", "text"), "doc_id").collect():
        text = row["text"] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = collections.Counter(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(zip(words, words[1:], words[2:])) if windows[w] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
        assert (row["n_words"], row["word_chars"], row["n_symbols"], row["n_dup_lines"], row["n_repeat_words"], row["base_failed"]) == \
            (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated), failed)
        assert not (failed and row["kept"])


def test_classifier_tells_held_out_texts_apart(spark):
    rng = random.Random(4)
    noisy = lambda n: " ".join(w + "***" for w in prose(rng, n).split())
    docs = documents(spark, [prose(rng, 60) if i % 3 else noisy(60) for i in range(300)] + [None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(200)] + [(None, 1, 0), (5, None, 0)],
                                   "doc_id long, quality int, toxic int")
    model = train_quality_model(docs, labels)
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, model).collect()}
    assert all((scores[i] >= 0.5) == (i % 3 > 0) for i in range(200, 300))
    assert len(scores) == 302 and all(0 <= s <= 1 for s in scores.values())
    kept = keep_good_texts(docs, model, 0.5)
    assert kept.columns == docs.columns and kept.filter("doc_id < 300").count() == 200
    assert train_quality_model(docs, labels.filter("quality = 1")) is None


def test_page_text_is_the_article(spark):
    page = ('<html><head><title>T</title><script>var t="</p>";</script></head><body><nav><ul><li>Home</ul></nav>'
            '<div class="cookie-notice">Accept</div>{}<div id=comments><p>First!</div><footer>&copy; x</footer></body>')
    article = "<article><h1>A &amp; b</h1><p>One  <b>two</b><br>three<p>Four<!-- no --> five</article>"
    plain = "<div><p>Text {} of its own, long enough to matter</p></div><div><p>Ring us</p></div>"
    rows = [(0, "http://a.example/1", page.format(article)), (1, None, None), (2, "http://a.example/2", ""),
            (3, "http://a.example/3", "<article>cut off <p")]
    rows += [(k, f"http://b.example/{k}", page.format(plain.format(k))) for k in range(10, 18)]
    found = {r["page_id"]: r["text"] for r in extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[0] == "A & b\nOne two three\nFour five"
    assert (found[1], found[2], found[3]) == ("", "", "cut off")
    assert all(found[k] == f"Text {k} of its own, long enough to matter" for k in range(10, 18))  # the site's repeated block goes


def page_texts(spark, htmls):
    rows = [(k, f"http://a.example/{k}", html) for k, html in enumerate(htmls)]
    found = extract_pages(spark, spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    return [r["text"] for r in sorted(found)]


def test_what_a_site_repeats_goes_inside_the_article_too(spark):
    rng = random.Random(8)
    own = [prose(rng, 20) for _ in range(12)]
    box = f"<div class=x1><p>{prose(rng, 12)}</p></div>"
    score = "<table><tr><td>{}</td><td>0</td></tr></table>"
    pages = [f"<main><p>{o} <a>Spark</a> too</p>{box}{score.format(o)}</main>" for o in own]
    assert page_texts(spark, pages) == [f"{o} Spark too\n{o}\n0" for o in own]
    teasers = [f"<div><p>{o}</p></div><article>{box}</article>" for o in own]
    assert page_texts(spark, teasers) == own  # the text is in a plain element and only the teaser is an article
    copies = [f"<article><p>{own[0]}</p><p>{own[1]}</p></article><div class=ad>{o}</div>" for o in own]
    assert page_texts(spark, copies) == [f"{own[0]}\n{own[1]}"] * 12


def test_long_notices_and_rare_menus_go_from_plain_pages(spark):
    rng = random.Random(9)
    own = [prose(rng, 10) for _ in range(130)]
    notice, menu = (f"<div><p>{prose(rng, 40)}</p></div>" for _ in range(2))
    pages = [f"{notice}<div><p>{o}</p></div>{menu if k < 6 else ''}" for k, o in enumerate(own)]
    assert page_texts(spark, pages) == own


def test_a_wrapper_named_after_its_sidebar_keeps_the_article():
    comments = "<div id=comments><article class=comment-body><p>Nice one</article><article><p>So true, every word of it</article></div>"
    html = ("<body class='search'><div class='page has-sidebar'><div class=sidebar><article class=teaser><p>Next</article></div>"
            f"<article class='post comments-open'><h1>Title</h1><p>The article itself is longer than anything else</article>{comments}</div>")
    page = parse(html)
    assert main_text(page, [0] * len(page.elements), set()) == "Title\nThe article itself is longer than anything else"
    page = parse(html.replace(" comments-open", ""))
    assert main_text(page, [0] * len(page.elements), set()) == "Title\nThe article itself is longer than anything else"


def test_empty_tables_give_empty_results(spark):
    docs, labels = documents(spark, []), spark.createDataFrame([], "doc_id long, quality int")
    path = new_run_dir(spark, "test-empty")
    write_packed_ids(docs, path, tokenizer_path(), end_id=2)
    results = [
        similar_groups(spark, docs), cut_repeats(spark, docs), document_digests(spark, path),
        pack_documents(spark, docs, tokenizer_path(), end_id=1), drop_recurring_lines(spark, docs),
        apply_rules(docs, train_line_model(docs, labels)), score_quality(docs, train_quality_model(docs, labels)),
        count_tokens(docs, piece_model_path()),
        extract_pages(spark, spark.createDataFrame([], "page_id long, url string, html string")),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_headings_of_a_large_corpus_stay_and_notices_go(spark):
    """Twelve of 3,000 documents share a heading of one word, twelve others a notice."""
    rng = random.Random(12)
    own = [prose(rng, 6) for _ in range(3000)]
    notice = prose(rng, 9)
    with_line = lambda k: f"Ingredients\n{own[k]}" if k < 12 else f"{own[k]}\n{notice}" if k < 24 else own[k]
    found = sorted(drop_recurring_lines(spark, documents(spark, [with_line(k) for k in range(3000)])).collect())
    assert [r["text"] for r in found] == [with_line(k) if k < 12 else own[k] for k in range(3000)]


def test_lines_of_one_very_long_text(spark):
    rng = random.Random(13)
    notice, long = prose(rng, 9), [f"{prose(rng, 1)} x{k}" for k in range(100_000)]
    docs = ["\n".join([*long[:50_000], notice, *long[50_000:], notice]), *(f"{prose(rng, 6)}\n{notice}" for _ in range(11))]
    assert sorted(drop_recurring_lines(spark, documents(spark, docs)).collect())[0]["text"] == "\n".join(long)
