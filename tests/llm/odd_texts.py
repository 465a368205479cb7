"""Made-up texts for the corpus tests: odd white space, marks, copies, no text at all and a very long one."""

TEXTS = [
    "", None, " ", "a  b\n\n c ", "it's I'LL", "x <|endoftext|>  y", "é　ß 日本語\t🙂", "▁ reads as a space", "\x01\x00 control",
    "Same Text", "same text", "same text", "SAME TEXT", "É same", "é same", "word " * 3000, "x" * 20_000,
    "The cats that sat, sat on the mat; 12 more came at 3.50 o'clock and purred all night long in the rain of May.",
    "the cats that sat, sat on the mat; 12 more came at 3.50 o'clock and purred all night long in the rain of May",
]


def documents(spark, texts=None, schema="doc_id long, text string"):
    """The texts with ascending keys, one row without a key, and one row twice."""
    texts = TEXTS if texts is None else texts
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows + ([(None, "same text"), (27, "Same Text")] if texts else []), schema)
