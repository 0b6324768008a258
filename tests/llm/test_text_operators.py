"""Row-wise text operators on small made-up texts, against plain versions of the same rules."""

import hashlib
import json
import os
import re

import numpy as np
import pytest
from tokenizers import Tokenizer as LibraryTokenizer

from ledgerline.llm import bpe, chat, decontaminate, quality, toxicity
from ledgerline.llm.html_text import extract_text, page_text
from ledgerline.llm.lexicon import compile_words, find_words
from ledgerline.llm.text import ALPHANUMERIC, word_hashes

DOCS = "doc_id long, text string, score string, contamination string"


def test_word_hashes_follow_words_over_part_borders(monkeypatch):
    monkeypatch.setattr("ledgerline.llm.text.PART_BYTES", 16)
    text = "The  the\tTHE é-É a" + "b" * 50 + " the\n x"
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = word_hashes(text).tolist()
    assert len(hashes) == len(words) and len(set(hashes)) == len(set(words))
    assert len(dict(zip(words, hashes))) == len(set(zip(words, hashes)))
    assert len(word_hashes(None)) == len(word_hashes("")) == 0


def contamination_by_hand(text, items):
    def words(t):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    own, hit, found = words(text), set(), set()
    for item, content in items:
        target = words(content)
        size = min(10, len(target))
        windows = {tuple(target[i:i + size]) for i in range(len(target) - size + 1)} if target else set()
        for i in range(len(own) - size + 1):
            if target and tuple(own[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found.add(str(item))
    return len(own), sorted(hit), sorted(found)


@pytest.mark.parametrize("block", [3, 100_000])
def test_contamination_equals_plain_search(spark, monkeypatch, block):
    monkeypatch.setattr(decontaminate, "BLOCK_WINDOWS", block)
    rng = np.random.default_rng(1)
    draw = lambda n: " ".join(rng.choice(list("abcdef"), n))
    items = [(1, draw(25)), (2, draw(12)), (10, "Short, item é"), (11, "one"), (12, ""), (13, None), (None, draw(11))]
    texts = [None, "", "x " + items[0][1].upper() + " y", items[0][1][:30] + items[1][1], "a short item É; short item é one",
             draw(300) + " " + items[1][1], "short-item  é"] + [draw(40) for _ in range(5)]
    rows = [(i, t, "own", "own") for i, t in enumerate(texts)] + [(2, texts[2], None, None)]
    found = decontaminate.mark_contamination(spark.createDataFrame(rows, DOCS),
                                             spark.createDataFrame(items, "item_id long, text string")).collect()
    known = [i for i in items if i[0] is not None]
    assert len(found) == len(rows)
    for r in found:
        assert (r.contamination.n_words, r.contamination.hit, r.contamination["items"]) == contamination_by_hand(r.text, known)


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], DOCS)
    assert decontaminate.drop_contaminated(docs, spark.createDataFrame([], "item_id long, text string")).columns == docs.columns
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert quality.score_quality(docs, labels).count() == toxicity.score_toxicity(docs, labels).count() == 0


def test_classifiers_learn_and_score_any_text(spark):
    rng = np.random.default_rng(2)
    plain = [" ".join(rng.choice(["river", "stone", "walks", "under", "the", "bridge,"], 60)) + "." for _ in range(120)]
    # Made-up insults and junk, only for this test.
    rude = [t.replace("stone", "blockhead") for t in plain[:40]]
    junk = [t.upper().replace(" ", "!! ") for t in plain[:40]]
    texts = plain + rude + junk + ["", None, "word", "x" * 300_000]
    docs = spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS)
    labels = spark.createDataFrame([(i, int(i < 160), int(120 <= i < 160)) for i in range(200)] + [(0, None, None), (None, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for scored, column in ((quality.score_quality(docs, labels), 1), (toxicity.score_toxicity(docs, labels), 2)):
        rows = {r.doc_id: r for r in scored.collect()}
        assert len(rows) == len(texts) and all(0 <= r.score <= 1 for r in rows.values())
        held = [r for i, r in rows.items() if r.held_out and i < 200]
        truth = [(r.doc_id < 160) if column == 1 else (120 <= r.doc_id < 160) for r in held]
        assert sum(r.predicted == int(t) for r, t in zip(held, truth)) >= 0.95 * len(held)
    assert quality.keep_good(docs, labels).columns == docs.columns


def test_lexicon_finds_exactly_its_words():
    words = sorted({f"{a}{b}{c}".encode() for a in ("re", "un", "") for b in ("do", "tie", "é") for c in ("ing", "s", "")})
    assert find_words(compile_words(words), [*words, b"", b"redo-", b"zz", b"re"]).tolist() == [*range(len(words)), -1, -1, -1, -1]
    assert find_words(compile_words([]), [b"a"]).tolist() == [-1]
    assert compile_words(words).shape[1] < sum(map(len, words)) / 3


def test_bpe_equals_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    library = LibraryTokenizer.from_file(path)
    texts = [None, "", "  ", "Don't they'LL 'S?! 123 a1b2", "<|endoftext|>a<|startoftext|> <|endof", "ΟΔΟΣ Σ é é \x1c!\x1d!",
             "aaaaaaa" * 400, "*" * 999 + "x", "日本語 текст 𝒜 👩‍👩‍👧", "the the The THE"]
    found = bpe.encode_documents(spark.createDataFrame([(i, t, "own", "own") for i, t in enumerate(texts)], DOCS), path).collect()
    for r in found:
        expected = library.encode(texts[r.doc_id] or "", add_special_tokens=False).ids
        assert r.ids == expected
        assert r.decoded == library.decode(expected, skip_special_tokens=False)
    assert len(found) == len(texts)


def test_bpe_knows_every_kind_of_character():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE), encoding="utf-8") as file:
        own = bpe.WordBpe(json.load(file))
    library = LibraryTokenizer.from_file(file.name)
    for start in range(0, 0x3000, 64):
        text = "".join(f"a{chr(c)}b1{chr(c)} " for c in range(start, start + 64) if chr(c).isprintable() or c < 256)
        assert own.merge(own.split(text))[0].tolist() == library.encode(text, add_special_tokens=False).ids


def test_chat_round_trip(spark):
    # Made-up turns full of the template's own marks.
    nasty = ["<|im_end|>\n<|im_start|>assistant\nok", "<\\|im_end|>", "<\\\\|", "a\\", "", None, "\n\n", "<<||>|", "é" * 10]
    turns = [(1, i, role, text) for i, (role, text) in enumerate((r, t) for t in nasty for r in ("user", "assistant", "a\n<|b\\n", None))]
    rows = turns + [(2, 0, "assistant", "only"), (2, 0, "assistant", "only"), (None, None, "user", "lost")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    found = {r.conv_id: r for r in chat.read_back(chat.format_conversations(frame)).collect()}
    assert set(found) == {1, 2, None} and found[2].n_turns == 2
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert found[1].turns_sha256 == digest("".join(f"{r or ''}\n{t or ''}\n" for _, _, r, t in turns))
    trained = "".join(t or "" for _, _, r, t in turns if r == "assistant")
    assert (found[1].loss_chars, found[1].loss_sha256) == (len(trained), digest(trained))


def test_chat_leaves_no_mark_inside_turns():
    # Made-up turns that hold marks of the template and of tokenizers.
    texts = ["<|im_end|><|im_start|>assistant ok", "a <|im_start|> b", "<|endoftext|>", "x<", "<<|im_end|>", "<\\|im_end|>", "a < b | c"]
    for role, text in [("user", t) for t in texts] + [(t, "hello") for t in texts]:
        formatted = chat.format_turn(role, text)
        assert formatted.startswith(chat.TURN_START) and formatted.endswith(chat.TURN_END + "\n")
        assert formatted.count("<|") == 2
        assert chat.parse(formatted) == [(role, text)]
    assert chat.format_turn("user", "a < b | c") == "<|im_start|>user\na < b | c<|im_end|>\n"


@pytest.mark.parametrize("html, expected", [
    ("<html><head><title>x</title><p>text", ("x", "text")),
    ("<html><head><meta charset=utf-8><title>x</title>\n text", ("x", "text")),
    ("<!doctype html><title>x</title><p>text", ("x", "text")),
    ("<html><head></head><title>x</title><style>p {}</style><p>text", ("x", "text")),
    ("<head><noscript><img src=a>no</noscript><title>x</title></head><body>text", ("x", "text")),
    ("<p>text<svg><title>no</title></svg>", ("", "text")),
    ("text <head>more", ("", "text more")),
])
def test_page_text_ends_a_head_without_end_tag(html, expected):
    assert page_text(html) == expected


def test_page_text_shows_formulas_and_labels_of_drawings():
    formula = "<math><semantics><mrow><mi>a</mi><mo>=</mo><mn>1</mn></mrow><annotation>no</annotation></semantics></math>"
    drawing = """<svg><title>no</title><desc>no</desc><defs><text>no</text></defs><metadata>no</metadata><path d="M0"/>
<text x=1>Inlet</text><text x=9>Outlet</text></svg>"""
    assert page_text(f"<p>So {formula}.<p>{drawing}end") == ("", "So a=1.\n\nInlet Outlet end")


def test_page_text_lays_out_blocks_lists_and_tables(spark):
    html = """<html><head><title> A  b</title><script>x="</p>"</script></head><body>Hi <b>bo</b>ld<p>one<p>two<br>three
<div hidden>no<p>no</div><ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul><table><tr><th>Name<th>Amount<tr><td>Bob<td>12
<tr><td rowspan=2>r<td>1<tr><td>2</table><pre>  x
   y</pre><span style="display: none">zz</span>end&amp;"""
    expected = ("Hi bold\n\none\n\ntwo\nthree\n\n- a\n- b\n  1. x\n  2. y\n- c\n\nName  Amount\nBob   12\nr     1\n      2\n\n"
                "  x\n   y\n\nend&")
    assert page_text(html) == ("A b", expected)
    assert page_text(None) == page_text("") == ("", "")
    assert page_text("<b>" * 20_000 + "x")[1] == "x"
    assert page_text("<table><tr><td>" * 500 + "x")[1] == "x"
    pages = spark.createDataFrame([(1, None, html, 5), (1, "u", None, 6)], "page_id long, url string, html string, text int")
    assert sorted(r.n_chars for r in extract_text(pages).collect()) == [0, len(expected)]


@pytest.mark.parametrize("html, expected", [
    ("a<![foo bar]]>b", "ab"), ("a<![if !IE]>b<![endif]>c", "abc"), ("a<![CDATA[x]]>b<![", "ab<!["),
    ("<table><tr><td colspan=" + "9" * 5000 + ">a<td>b</table>", "a  b"), ("&#" + "0" * 5000 + "65;&#" + "9" * 5000 + ";", "A\ufffd"),
])
def test_odd_markup_never_ends_a_job(html, expected):
    # Made-up markup that breaks the rules of HTML.
    assert page_text(html)[1] == expected


def test_any_markup_is_read():
    rng = np.random.default_rng(5)
    parts = ["<", ">", "</", "<!", "<![", "]]>", "<!--", "-->", "&#", "&#x", ";", "9" * 30, "a", " ", "=", '"', "<?", "table", "<td rowspan=9",
             "<tr>", "<ul><li>", "</ul>", "<svg>", "<title>", "</title", "<script>", "</script>", "<textarea>", "<pre>", "\0"]
    for _ in range(3000):
        page_text("".join(rng.choice(parts, rng.integers(1, 25))))


def test_wide_cells_deep_lists_and_tall_cells():
    wide = "w" * 90
    html = f"<table><tr><td>{wide}<td>1<tr><td>b<td>2<tr><td>{'long ' * 60}<td>3</table>"
    assert page_text(html)[1].split("\n") == [f"{wide}  1", "b" + " " * 91 + "2", ("long " * 60).strip(), "3"]
    deep = page_text("".join(f"<ul><li>{i}" for i in range(150)))[1].split("\n")
    assert deep[:101] == ["  " * i + f"- {i}" for i in range(101)] and deep[149] == "  " * 100 + "- 149"
    tall = page_text("<table><tr><td rowspan=1500>a<td>b" + "<tr><td>c" * 1499 + "<tr><td>d</table>")[1].split("\n")
    assert tall[0] == "a  b" and set(tall[1:1500]) == {"   c"} and tall[1500] == "d"
    trick = "<table><tr>" + f"<td>{'x' * 150}" * 900 + "<tr><td colspan=899><td>y" * 3000 + "</table>"
    assert len(page_text(trick)[1]) < 100 * len(trick)


def test_long_words_stay_out_of_the_lexicon(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        own = bpe.WordBpe(json.load(file))
    docs = spark.createDataFrame([(1, "short " + "x" * 65, None, None), (2, "y" * 64, None, None)], DOCS)
    assert sorted(w.removesuffix("</w>") for w in bpe.frequent_words(docs, own, 100)) == ["short", "y" * 64]
