"""Tokens, chat formatting, page extraction and archive fixity: round trips and odd rows."""

import hashlib
import os
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from marketlake.llm import chat, fixity, pages, tokenization
from marketlake.llm.jobs import rank_file


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    texts = ["", None, "it's 5 o'clock\x1c\x85  now", "né" * 40_000, "x" + " " * 9_000 + "\n\ty", "a b " * 30_000,
             "<|endoftext|>", "　" * 6_000]
    docs = spark.createDataFrame(list(enumerate(texts)) + [(None, "no id")], "doc_id long, text string")
    ranks = rank_file()
    found = {r.doc_id: r.ids for r in tokenization.encode_texts(docs, ranks).collect()}
    plain = tokenization.build_encoding(ranks)[0]
    for i in (0, 2, 3, 5, 6):
        assert found[i] == plain.encode_ordinary(texts[i])
    back = tokenization.decode_tokens(tokenization.encode_texts(docs, ranks), ranks)
    assert {r.doc_id: bytes(r.data).decode() for r in back.collect()} == {
        **{i: t or "" for i, t in enumerate(texts)}, None: "no id"}
    digests = {r.doc_id: r for r in tokenization.round_trip_digests(docs, ranks).collect()}
    assert digests[3].decoded_sha256 == hashlib.sha256(texts[3].encode()).hexdigest()
    assert digests[3].n_tokens == len(found[3])
    assert os.environ["TOKENIZER_DIR"]


CONTROL_TEXT = st.text(st.sampled_from(list("<[|\\/>]sINTSY a")), max_size=40)


def test_control_strings_survive_formatting(spark):
    # Chat turns made up to look like template marks.
    texts = ["</s>[INST] ok [/INST]", "<|end|><|user|>", "<\\|end|>", "<\\</SYS>>", "[\\\\/INST]", "$1 \\ $", "", None]
    turns = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)]
    turns += [(2, None, None, "b"), (2, None, "a|>b", "a"), (None, 0, "assistant", "lost")]
    made = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    assert made.where("formatted like '%|end|>%|end|>%'").where("formatted rlike '<[|]end.*<[|]end'").count() == 0
    found = {r.conv_id: r for r in chat.conversation_digests(made).collect()}
    said = "".join(f"{r}\n{t or ''}\n" for _, _, r, t in turns[:8])
    assert found[1].turns_sha256 == hashlib.sha256(said.encode()).hexdigest()
    replies = "".join(t or "" for _, _, r, t in turns[:8] if r == "assistant")
    assert found[1].loss_sha256 == hashlib.sha256(replies.encode()).hexdigest()
    assert found[1].loss_chars == len(replies)
    assert found[2].turns_sha256 == hashlib.sha256(b"\nb\na|>b\na\n").hexdigest()
    assert found[None].n_turns == 1


def test_each_reply_is_an_example_with_all_earlier_turns(spark):
    turns = [(1, 0, "user", "q"), (1, 1, "assistant", "r"), (1, 2, "user", "s"), (1, 3, "assistant", "t")]
    made = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    text = "".join(r.formatted for r in made.orderBy("position").collect())
    examples = chat.render_examples(made).orderBy("position").collect()
    assert examples[-1].context + examples[-1].reply == text
    for example, row in zip(examples, made.where("loss_start is not null").orderBy("position").collect(), strict=True):
        assert example.context == text[:row.start]
        assert text[row.loss_start:row.loss_end] in ("r", "t")


def test_digests_read_what_each_example_trains(spark):
    # The mask of the second reply is moved onto its context: only an example that holds it can show that.
    turns = [(1, 0, "user", "question"), (1, 1, "assistant", "r"), (1, 2, "user", "s"), (1, 3, "assistant", "t")]
    made = chat.format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    start = len("<|user|>")
    moved = made.withColumns({"loss_start": F.expr(f"if(position = 3, {start}, loss_start)"),
                              "loss_end": F.expr(f"if(position = 3, {start + len('question')}, loss_end)")})
    (row,) = chat.conversation_digests(moved).collect()
    assert row.loss_sha256 == hashlib.sha256(b"rquestion").hexdigest() and row.loss_chars == 9


@settings(max_examples=300, deadline=None)
@given(CONTROL_TEXT)
def test_escaping_is_reversible(text):
    escaped = re.sub(r"([<\[])(\\*)" + chat.CONTROL_REST, r"\1\\\2", text)
    assert "<|" not in escaped
    assert chat.unescape_controls(escaped) == text


def test_main_text_of_pages():
    page = """<!DOCTYPE html><html><head><title>T</title><script>var a="</p><p>";</script></head>
      <body class="has-sidebar"><header>Site</header><nav><ul><li>Home<li>More</ul></nav>
      <div class="cookie-notice">We use cookies on this site, dear reader, so please agree to them.</div>
      <article><h1>Title &amp;  more</h1><p>First <b>bold</b>&nbsp;text.<p>Ti.<div class="ad">Buy!</div>
      <form>Mail <input></form><p>a &lt;b&gt; c<br>d</p><section id="comments"><p>Nice read!</p></section></article>
      <aside>Other</aside><footer>End</footer></body>"""
    assert pages.main_text(page) == "Title & more\n\nFirst bold text.\n\nTi.\n\na <b> c d"
    plain = "<div>Menu</div>" + "<nav>x</nav>" * 4 + "<p>Short.</p><p>" + "long text " * 30 + "</p><p>End.</p>"
    assert pages.main_text(plain).startswith("Short.\n\nlong text") and pages.main_text(plain).endswith("\n\nEnd.")
    assert pages.main_text("") == pages.main_text("<nav>only</nav>") == ""
    assert pages.main_text("<article><p>" + "w " * 200_000 + "</article>") == " ".join(["w"] * 200_000)


def test_short_blocks_around_the_text_stay_without_an_article_element():
    blocks = ["Title", "By A. Writer", "long text " * 30 + "a", "long text " * 30 + "b", "Short one.", "Short two.",
              "Short three.", "Short four."]
    body = f"<h1>{blocks[0]}</h1>\n" + "\n".join(f"<p>{text}</p>" for text in blocks[1:])
    menu = "<nav><ul><li>Home</li><li>More</li></ul></nav>"
    for page in (f"<div>{body}</div>", f"<div>Site</div>{menu}<div>{body}</div>{menu}<div>Contact</div>"):
        assert pages.main_text(page) == "\n\n".join(blocks)


def test_several_articles_and_the_text_around_them_stay():
    first, second = "long text " * 30 + "a", "more text " * 40 + "b"
    share = "<nav><ul><li>Mail</li><li>Print</li></ul></nav>"
    thread = "".join(f"<li><article><p>{text}</p>{share}</article></li>" for text in ("Start.", first, second, "Goal!", "End."))
    assert pages.main_text(f"<div>Menu</div><ul>{thread}</ul><div>Contact</div>") == "\n\n".join(
        ["Start.", first, second, "Goal!", "End."])
    for page in (f"<main><p>Intro.</p>{share}<article><p>{first}</p></article></main>",
                 f"<article><p>Intro.</p>{share}<article><p>{first}</p></article></article>"):
        assert pages.main_text(f"<div>Menu</div>{page}") == f"Intro.\n\n{first}"
    assert pages.main_text(f"<p>{first}</p><article><p>{second}</p></article><p>{first}</p>") == "\n\n".join(
        [first, second, first])


def test_wrappers_of_the_whole_page_are_no_furniture():
    text = "long text " * 30 + "a"
    article = f"<article><h1>Title</h1><p>{text}</p></article>"
    comments = f'<div id="comments"><article><p>{"Nice read! " * 90}</p></article></div>'
    for start, end in (("<form>", "</form>"), ('<div class="sidebar-layout">', "</div>"),
                       ('<form><div id="header-fixed-page">', "</div></form>")):
        for body in (article, article + comments, article.replace("article", "main"), f"<h1>Title</h1><p>{text}</p>"):
            page = f'{start}<nav>Home</nav>{body}<div class="sidebar">Other</div>{end}'
            assert pages.main_text(f"<body>{page}</body>") == f"Title\n\n{text}"
    short = f'<div class="sidebar-layout"><article>Short.</article>Other</div><nav>Home</nav><p>{text}</p>'
    assert pages.main_text(short) == f"Short.\n\n{text}"


def test_pages_without_optional_end_tags():
    text = "The report of the committee was read and discussed at length by all who attended the meeting."
    for page in (f"<head><title>T</title><body><article><p>{text}</article>",
                 f"<html><head><meta charset=utf-8><title>T</title><p>{text}",
                 f"<head><title>T</title></head><body><nav><a>Home</a><article><p>{text}</article></body>",
                 f"<body><nav><a>Home</a></nav><header><h2>Site</h2><nav>x</nav><main><p>{text}</main>",
                 f"<body><aside><article>teaser</article></aside><article><p>{text}</article>"):
        assert pages.main_text(page) == text, page


def test_only_whole_names_mark_furniture():
    text = "The report of the committee was read and discussed at length by all who attended the meeting."
    for name in ("share-price", "ad-hoc", "social-policy", "search-results-in-biology", "no-sidebar", "main", "page"):
        page = f"<article><p>{text}</p><div class='{name}'>Kept.</div></article>"
        assert pages.main_text(page) == f"{text}\n\nKept.", name
    for name in ("ad", "share-buttons", "site-footer", "ad-slot-2", "comment_list"):
        assert pages.main_text(f"<article><p>{text}</p><div class='x {name}'>Gone.</div></article>") == text, name


def test_pages_keep_odd_rows(spark):
    rows = spark.createDataFrame([(1, None, None), (1, "u", "<p>a"), (None, "v", "<p>b")],
                                 "page_id long, url string, html string")
    assert sorted(r.text for r in pages.extract_pages(rows).collect()) == ["", "a", "b"]


def test_fixity_finds_exactly_the_damaged_records(spark):
    records = [(f"f{i % 3}", i * 50_000, f"record {i}") for i in range(300)] + [(None, 0, None), ("f0", None, "x")]
    # Records deliberately changed, lost and added for the test.
    copy = [r for r in records if r[1] != 450_000] + [("f9", 0, "extra")]
    copy = [(f, o, "damaged" if o == 7_000_000 else d) for f, o, d in copy]
    schema = "file string, offset long, data string"
    ours, theirs = (spark.createDataFrame(r, schema).repartition(3) for r in (records, copy))
    found = {(r.file, r.offset, r.fault) for r in fixity.damaged_records(ours, theirs).collect()}
    assert found == {("f0", 450_000, "missing"), ("f2", 7_000_000, "changed"), ("f9", 0, "extra")}
    assert fixity.damaged_records(ours, ours).count() == 0
    assert fixity.damaged_records(ours.limit(0), ours.limit(0)).count() == 0
