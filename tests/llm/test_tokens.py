import os
import random
import zlib
from array import array

from tokenizers import Tokenizer

from larchmere.llm.packing import pack_documents, plan_places
from larchmere.llm.token_counts import count_tokens, read_tokenizer
from tests.llm.conftest import TEXTS


def test_counts_equal_the_librarys(docs, no_docs, tokenizers_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "byte_bpe_50k.json"))
    got = {r.doc_id: r for r in count_tokens(docs, read_tokenizer("byte_bpe_50k.json"), 512).collect()}
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        assert (got[i].n_bytes, got[i].n_tokens, got[i].over_limit) == (len((text or "").encode()), n, n > 512)
    assert count_tokens(no_docs, read_tokenizer("byte_bpe_50k.json"), 512).count() == 0


def _assert_gapless(places, capacity):
    """``places``: (sequence, offset, length) of every piece."""
    ends = {}
    for sequence, offset, length in sorted(places):
        assert offset == ends.get(sequence, 0)
        ends[sequence] = offset + length
    assert max(ends.values(), default=0) <= capacity


def test_every_rank_has_one_place():
    random.seed(3)
    for _ in range(100):
        capacity = random.choice([10, 30, 100])
        counts = {random.randint(1, capacity): random.randint(1, 30) for _ in range(random.randint(0, 30))}
        places = [
            (sequence + (rank - first) // each, offset + (rank - first) % each * length, length, rank)
            for length, first, last, sequence, each, offset in plan_places(counts, capacity) for rank in range(first, last + 1)]
        assert sorted((length, rank) for *_, length, rank in places) == sorted((n, k) for n, c in counts.items() for k in range(c))
        _assert_gapless([p[:3] for p in places], capacity)


def test_packed_pieces_hold_every_token(spark, docs, no_docs, tokenizers_dir):
    tokenizer = Tokenizer.from_file(os.path.join(tokenizers_dir, "word_bpe_49k.json"))
    rows = pack_documents(spark, docs, read_tokenizer("word_bpe_49k.json"), keep_ids=True).collect()
    _assert_gapless([(r.sequence_id, r.offset, r.length) for r in rows], 4096)
    for i, text in enumerate(TEXTS):
        pieces = sorted((r for r in rows if r.doc_id == i), key=lambda r: r.piece)
        assert [t for r in pieces for t in r.ids] == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert all(r.ids_crc32 == zlib.crc32(array("I", r.ids).tobytes()) and len(r.ids) == r.length for r in pieces)
        assert all(r.length == 4096 for r in pieces[:-1])
    assert pack_documents(spark, no_docs, read_tokenizer("word_bpe_49k.json")).count() == 0
