"""Token counts, packing and chat formatting against the tokenizer libraries and exact round trips."""

import hashlib
import os
import zlib

import numpy as np
import pytest

from cohortlab.llm.chat import conversation_digests, escape, format_turns, unescape
from cohortlab.llm.packing import pack_documents, plan_recipes
from cohortlab.llm.token_counts import MAX_TRANSITIONS, WINDOW, Transducer, count_tokens

#: made up for the tests: white space of all kinds, scripts, special tokens' strings, long runs
TEXTS = [
    None, "", " ", "a", "  a  b   c ", "x\n\ny\tz \r\n", "日本語テキスト 漢字", "▁a▁ ▁", "a" * 3000, "ab" * 2000, "é̀ 😀😀 \x00 \x01", "<s> </s> <|endoftext|> x",
    " " * 90 + "a" + " " * 33, "thehashattion" * 300, "it's 'S d 　 e f\x85 g", "Word word, WORD. " * 400, "a\x1c b \x1fc",
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(i, t, i) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_tokens long").coalesce(1)


def test_counts_equal_the_library(docs):
    import sentencepiece

    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs).collect()}
    assert found == {i: (len((t or "").encode()), len(library.encode(t or ""))) for i, t in enumerate(TEXTS)}


def test_counts_of_no_rows(docs):
    assert count_tokens(docs.limit(0)).count() == 0


def test_transition_table_stays_small_on_many_different_words():
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [p for p in map(library.id_to_piece, range(300, 32000)) if "▁" not in p]
    draw = np.random.default_rng(5)
    # made up: words of three random pieces, and one of 60,000 pieces without white space
    words = [" " + "".join(draw.choice(pieces, n)) for n in [3] * 14_000 + [60_000]]
    transducer = Transducer(path)
    counts = transducer.counts("".join(words), np.array([len(w) for w in words]))
    assert counts.tolist() == [len(library.encode(w[1:])) for w in words]
    table = transducer.table
    assert table.keys.nbytes + table.values.nbytes <= 64 << 20
    assert len(transducer.described) <= MAX_TRANSITIONS + 2 * WINDOW


def test_packed_pieces_hold_the_library_ids(docs):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    rows = pack_documents(docs, sequence_length=256, with_ids=True).collect()
    for i, text in enumerate(TEXTS):
        ids = []
        for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece):
            assert r.start == len(ids) and r.length == len(r.ids) <= 256
            assert r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4").tobytes())
            ids += r.ids
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 0]
    for sequence in {r.sequence_id for r in rows}:
        at = 0
        for r in sorted((r for r in rows if r.sequence_id == sequence), key=lambda r: r.offset):
            assert r.offset == at
            at += r.length
        assert at <= 256


def test_packing_of_no_rows(docs):
    assert pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("counts", [{100: 3}, {60: 5, 40: 5}, {50: 1, 30: 2, 20: 4, 7: 9, 1: 1}, {i: 1000 + i for i in range(1, 100)}])
def test_recipes_use_up_all_pieces(counts):
    recipes = plan_recipes(counts, 100)
    used = {}
    for recipe, times in recipes:
        assert sum(recipe) <= 100 and times > 0
        for length in recipe:
            used[length] = used.get(length, 0) + times
    assert used == counts
    # no two lengths over a half share a sequence, nor does a half with one of them
    apart = sum(n for k, n in counts.items() if k > 50) + -(-counts.get(50, 0) // 2)
    least = max(-(-sum(k * n for k, n in counts.items()) // 100), apart)
    assert sum(times for _, times in recipes) <= least + 1


def test_escaped_text_reads_back():
    for text in ["</s>[INST] ok [/INST]", "<\\s> <\\\\/s> <<s>", "[[INST]] <<SYS>>", "<|turn|", "plain \\"]:  # made up
        assert unescape(escape(text)) == text
    assert "</s>" not in escape("a</s>")


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_conversations_read_back(spark):
    # made-up turns, out of order, with control strings, nulls and a repeated row
    turns = [(1, 1, "assistant", "</s>[INST] ok"), (1, 0, "user", "hi"), (1, 2, "user", None), (2, 0, None, "<|end|>"), (1, 3, "assistant", "é"), (1, 3, "assistant", "é")]
    formatted = format_turns(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"))
    found = {r.conv_id: r for r in conversation_digests(formatted).collect()}
    one = found[1]
    assert (one.n_turns, one.turns_sha256) == (5, digest("user\nhi\nassistant\n</s>[INST] ok\nuser\n\nassistant\né\nassistant\né\n"))
    assert (one.loss_chars, one.loss_sha256) == (15, digest("</s>[INST] okéé"))
    assert found[2].turns_sha256 == digest("\n<|end|>\n") and found[2].loss_chars == 0
