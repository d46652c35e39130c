"""Small texts for the tests, invented here, with the odd cases that real tables hold."""

PROSE = ("The crew checked both rotors before the first flight of the day and wrote the wind speed into the log book, "
         "then one of them walked to the far end of the field to watch the landing from there.")
OTHER = "Zwei Boote lagen am Steg und der Regen fiel auf das Wasser, als die Glocke vom anderen Ufer her zu hören war."

TEXTS = [
    (1, PROSE), (2, PROSE), (2, PROSE), (3, PROSE.replace("far", "near")), (4, OTHER + "\n" + PROSE), (5, None), (6, ""),
    (7, " \t\n "), (8, "one two"), (9, "ONE  two"), (10, "again and " * 60), (11, "x" * 300 + OTHER), (12, OTHER),
    (None, PROSE + " " + OTHER), (13, "Straße ΑΣ 'll <|endoftext|> 42 日本語 !!"), (14, "line\nline\n\nother\nline"),
    (15, " ".join(f"word{i % 977}" for i in range(30_000))), (5, OTHER),
]


def table(spark, rows=TEXTS):
    """The texts as (key, text), with a column that other tables also have."""
    return spark.createDataFrame([(k, t, "clash") for k, t in rows], "key long, text string, token string").repartition(3)
