"""Order files that arrive over several runs, with bad records."""

from mercadia.plans.arriving_files import ORDER_TABLES, load_arriving_files, load_report, loaded_rows, rejected_records
from mercadia.sources.schemas import RAW_SCHEMAS


def test_files_load_once_and_bad_records_are_kept(spark, tmp_path):
    incoming, root = tmp_path / "incoming", str(tmp_path / "stored")
    for name in ORDER_TABLES:
        (incoming / name).mkdir(parents=True)
        (incoming / name / "none.csv").write_text(",".join(RAW_SCHEMAS[name].names) + "\n")

    def arrive(name, file, *records):
        (incoming / name / file).write_text("\n".join([",".join(RAW_SCHEMAS[name].names), *records]) + "\n")

    # Records made up for the test.
    arrive("order_payments", "a.csv", "o1,1,boleto,1,2.50", "o2,x,boleto,1,2.50", "o3,1,boleto,1", "o1,1,boleto,1,2.50")
    arrive("order_reviews", "a.csv", 'r1,o1,5,,"two\nlines, ""quoted""",2018-01-01 00:00:00,junk', 'r2,o1,5,,"cut\nshort",2018-01-01 00:00:00')
    load_arriving_files(spark, str(incoming), root)
    arrive("order_payments", "b.csv", "o4,1,,1,", "o5,1,boleto,1,2.50,more")
    load_arriving_files(spark, str(incoming), root)
    load_arriving_files(spark, str(incoming), root)

    report = {r.table_name: tuple(r)[1:] for r in load_report(spark, root).collect()}
    assert report == {"order_headers": (0, 0, 0), "order_items": (0, 0, 0), "order_payments": (6, 3, 3), "order_reviews": (2, 1, 1)}
    assert sorted(r.order_id for r in loaded_rows(spark, root, "order_payments").collect()) == ["o1", "o1", "o4"]
    review = loaded_rows(spark, root, "order_reviews").first()
    assert review.review_comment_message == 'two\nlines, "quoted"' and review.review_answer_timestamp is None
    bad = {(r.source_file.rsplit("/", 1)[1], r.bad_record.strip()) for r in rejected_records(spark, root, "order_payments").collect()}
    assert bad == {("a.csv", "o2,x,boleto,1,2.50"), ("a.csv", "o3,1,boleto,1"), ("b.csv", "o5,1,boleto,1,2.50,more")}
    assert "cut\nshort" in rejected_records(spark, root, "order_reviews").first().bad_record
