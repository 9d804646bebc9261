"""Token ids against the tokenizer that the vocabulary's JSON file describes; all texts are made up for the tests."""

from __future__ import annotations

import os

from tokenizers import Tokenizer

from kohort.llm import packing


def test_ids_equal_those_of_the_tokenizer_file(spark):
    folder = os.environ["TOKENIZER_DIR"]
    texts = ["end of one text<|endoftext|>next text", "<|endoftext|><|endoftext|> a", "<|endoftext", "plain  text, it's é\n\n 12", ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = packing.token_pieces(docs, os.path.join(folder, "byte_bpe_50k.tiktoken"), tokens=True).collect()
    whole = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    assert {r["doc_id"]: r["tokens"] for r in got} == {i: [*whole.encode(t, add_special_tokens=False).ids, 0] for i, t in enumerate(texts)}
