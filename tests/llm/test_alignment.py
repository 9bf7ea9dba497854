import hashlib
import os
from collections import Counter, defaultdict

import pytest

from larchmere.llm.alignment import align_tokens
from larchmere.llm.token_counts import byte_symbols, read_tokenizer, read_tokenizer_model
from tests.llm.conftest import TEXTS

# Made-up texts on which the tokenizers split characters, keep runs of white
# space together, or change the text (a literal word mark).
ODD = [
    "x  y\n\n  z\t<s> </s> <|endoftext|>", " two", "\n", " ", "a   b　  c  d\x1c  e", "▁mark", "\r\n);\r\n  );\r",
    "🙂🙃 日本\n語 𝔘𝔫𝔦", "\x00 a", "don't  stop 12 345", "é" * 50, "ﬁ Å é",
]


def brute_force(texts, folder):
    """Whole texts through both libraries, and every pair of tokens compared."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    byte = {c: i for i, c in enumerate(byte_symbols())}

    def spans(tokens):
        out, at = [], 0
        for i, t in tokens:
            out.append((i, at, at + len(t)))
            at += len(t)
        return out

    docs, counts = [], Counter()
    for text in texts:
        own_a = own_b = []
        if text:
            e = a.encode(" " + text, add_special_tokens=False)
            own_a = [(i, bytes(byte[c] for c in t)) for i, t in zip(e.ids, e.tokens, strict=True)]
            own_b = [(i, bytes([int(b.id_to_piece(i)[3:5], 16)]) if b.is_byte(i) else b.id_to_piece(i).replace("▁", " ").encode())
                     for i in b.encode(text)]
            if {b"".join(t for _, t in x) for x in (own_a, own_b)} != {(" " + text).encode()}:
                own_a = own_b = []
        own_a, own_b = spans(own_a), spans(own_b)
        links, j = [], 0
        for i, s, e in own_a:
            while j and own_b[j][1] > s:
                j -= 1
            while j < len(own_b) and own_b[j][1] < e:
                if own_b[j][2] > s:
                    links.append((i, own_b[j][0]))
                j += 1
            j = max(0, j - 1)
        docs.append((own_a, own_b, links))
        counts.update(links)
    best = defaultdict(int)
    for (_, j), n in counts.items():
        best[j] = max(best[j], n)
    out = []
    for own_a, own_b, links in docs:
        ends = sorted({e for *_, e in own_a} & {e for *_, e in own_b})
        groups = [
            ",".join(str(i) for i, _, e in own_a if s < e <= t) + "|" + ",".join(str(i) for i, _, e in own_b if s < e <= t)
            for s, t in zip([0, *ends], ends, strict=False)
        ] if len(ends) < 3000 else None
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest() if groups else "" if groups == [] else None
        out.append((len(own_a), len(own_b), len(ends), len(links), sum(counts[p] == best[p[1]] for p in links), sum(counts[p] for p in links), digest))
    return out


def test_alignment_equals_brute_force(spark, sf, tokenizers_dir):
    given = [r["text"] for r in spark.read.parquet(f"{sf}/documents.parquet").orderBy("doc_id").limit(150).collect()]
    texts = TEXTS + ODD + given
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, key string")
    model = read_tokenizer_model("piece_bpe_32k.model", tokenizers_dir)
    got = align_tokens(spark, docs.repartition(3), read_tokenizer("byte_bpe_50k.json", tokenizers_dir), model).orderBy("doc_id").collect()
    for text, row, expected in zip(texts, got, brute_force(texts, tokenizers_dir), strict=True):
        assert tuple(row)[1:5] == expected[:4], repr(text)[:80]
    for text, row, expected in zip(texts, got, brute_force(texts, tokenizers_dir), strict=True):
        assert tuple(row)[1 : 7 + (expected[6] is not None)] == expected[: 6 + (expected[6] is not None)], repr(text)[:80]


@pytest.mark.parametrize("rows", [[], [(1, None), (1, "")]])
def test_no_tokens(spark, tokenizers_dir, rows):
    model = read_tokenizer_model("piece_bpe_32k.model", tokenizers_dir)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    out = align_tokens(spark, docs, read_tokenizer("byte_bpe_50k.json", tokenizers_dir), model).collect()
    assert [tuple(r) for r in out] == [(1, 0, 0, 0, 0, 0, 0, "")] * len(rows)
