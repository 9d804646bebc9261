"""Token groups of two tokenizers against a plain walk over byte offsets; all texts are made up for the tests."""

from __future__ import annotations

import os
from collections import Counter
from itertools import accumulate

from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer
from tokenizers.decoders import ByteLevel

from kohort.llm import alignment

SCHEMA = "doc_id long, text string, links string, row int, groups double"
TEXTS = [
    "An unremarkable sentence, with numbers 1234 and words.", "Überraschung: naïve café señor 漢字 🙂", "  double  spaces\n\tand\r\nbreaks ", "end<|endoftext|>mark <s>x</s> <0x41>",
    None, "", " ", "a▁b", "same words same words", "same words same words", "x" * 3000, "antidisestablishmentarianism " * 400,
]


def plain_groups(a: list[tuple[int, int]], b: list[tuple[int, int]]) -> list[tuple[list[int], list[int]]]:
    """Ids between the byte offsets at which tokens of both end; tokens are given as id and end."""
    cuts = sorted({end for _, end in a} & {end for _, end in b})
    return [tuple([i for i, end in side if start < end <= stop] for side in (a, b)) for start, stop in zip([0, *cuts], cuts)]


def test_groups_and_links_equal_a_plain_walk(spark):
    folder = os.environ["TOKENIZER_DIR"]
    bpe, pieces = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    bpe.encode_special_tokens = True
    size = lambda i: 1 if pieces.is_byte(i) else len(pieces.id_to_piece(i).replace("▁", " ").encode())
    found = {}
    for n, text in enumerate(TEXTS):
        if not text or "▁" in text:
            found[n] = ([], [], [])
            continue
        code = bpe.encode(" " + text, add_special_tokens=False)
        lengths = [len(token) for token in code.tokens]
        assert ByteLevel().decode(code.tokens) == " " + text
        a, b = list(zip(code.ids, accumulate(lengths))), pieces.encode(text)
        found[n] = (a, b, plain_groups(a, list(zip(b, accumulate(map(size, b))))))
    counts = Counter((g[0][-1], g[1][-1]) for *_, groups in found.values() for g in groups)
    best = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    write = lambda ids: ",".join(map(str, ids))

    docs = spark.createDataFrame([(i, t, "x", 1, 0.5) for i, t in enumerate(TEXTS)], SCHEMA).repartition(3)
    aligned = alignment.align_texts(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    got = {r["doc_id"]: r for r in alignment.score_links(aligned).collect()}
    assert len(got) == len(TEXTS)
    for n, (a, b, groups) in found.items():
        links = [(g[0][-1], g[1][-1]) for g in groups]
        row = got[n]
        assert row["groups"] == ";".join(f"{write(x)}|{write(y)}" for x, y in groups)
        assert (row["n_a"], row["n_b"], row["n_groups"], row["n_links"]) == (len(a), len(b), len(groups), len(links))
        assert row["n_best"] == sum(counts[link] == best[link[1]] for link in links)
        assert row["count_sum"] == sum(counts[link] for link in links)
    none = alignment.align_texts(spark.createDataFrame([], SCHEMA), os.path.join(folder, "byte_bpe_50k.tiktoken"), os.path.join(folder, "piece_bpe_32k.model"))
    assert alignment.score_links(none).count() == 0
