import os

from pyspark.sql import functions as F
from tokenizers import Tokenizer

from geopulse.llm.bpe import codec

# Made up for the test: scripts, controls, contractions, special tokens, and runs that make the
# encoder step back.
TEXTS = [
    None, "", " \n\t ", "The cat's hat, isn't it?", "ΑΣ ΟΔΟΣ Σ", "a\x00b \x1c c\x85d", "<|endoftext|>x<|startoftext|>",
    "é é 한국어 日本語 😀👨‍👩‍👧 İ ǅ ½²", "a" * 500, "abcabcabc" * 3000, "!!!???...--==++", "ﬁ ﷺ ß", "unbelievableness internationalization",
    "x" * 70_000 + " y", "'S 'LL don'T 'tis", "1234567890 0x7f",
]


def test_ids_and_text_equal_the_tokenizers_library(spark, tokenizers):
    path = os.path.join(tokenizers, "word_bpe_49k.json")
    encode, decode = codec(spark, path)
    docs = spark.createDataFrame(list(enumerate(TEXTS)) + [(3, TEXTS[3])], "ids long, text string")
    coded = docs.withColumn("codes", encode("text")).withColumn("back", decode("codes"))
    plain = Tokenizer.from_file(path)
    assert coded.count() == len(TEXTS) + 1
    for row in coded.collect():
        ids = plain.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["codes"] == ids
        assert row["back"] == plain.decode(ids, skip_special_tokens=False)
    assert docs.where(F.lit(False)).select(encode("text")).isEmpty()
    assert [r[0] for r in spark.createDataFrame([(None,), ([],)], "ids array<int>").select(decode("ids")).collect()] == ["", ""]
