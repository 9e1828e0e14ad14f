"""File readers: label/message text files and class lists."""

from tomelab.sources import readers


def test_messages_round_trip_through_tab_separated_files(spark, tmp_path):
    # Made-up messages with tabs, quotes, line breaks, padding and an empty text.
    rows = [
        ("spam", "WIN a prize\tnow!!"),
        ("ham", 'she said "hi"\nthen left'),
        (" Spam ", "  padded  "),
        ("ham", ""),
        ("other", "x"),
    ]
    src = spark.createDataFrame(rows, "label string, message string")
    path = str(tmp_path / "msgs")
    (src.coalesce(2).write.option("sep", "\t").option("quote", '"').option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path))
    got = sorted((r.label, r.text) for r in readers.read_labeled_messages(spark, path).collect())
    assert got == sorted([(1, "WIN a prize\tnow!!"), (0, 'she said "hi"\nthen left'), (1, "  padded  "), (0, ""), (0, "x")])


def test_class_list_numbers_lines_and_splits_names(spark, tmp_path):
    p = tmp_path / "classes.txt"
    p.write_text("n01\tgoldfish, Carassius auratus\nn02\nn03\ttabby, tabby cat\n")
    got = [(r.class_key, r.class_id, list(r.names)) for r in readers.read_class_list(spark, str(p)).orderBy("class_id").collect()]
    assert got == [("n01", 0, ["goldfish", "Carassius auratus"]), ("n02", 1, []), ("n03", 2, ["tabby", "tabby cat"])]
