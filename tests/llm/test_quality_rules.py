import re
from collections import Counter

from hypothesis import given, settings
from hypothesis import strategies as st

from sparkworks.llm import quality_rules as Q

PROSE = "the quiet river bends past old stone mills where nobody has worked for many years now"


def by_hand(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(5)}
    lines, dup = set(), 0
    for line in text.split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            dup += line in lines
            lines.add(line)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated))


def judged(spark, texts, rules=Q.RULES):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r["_row"]["doc_id"]: r for r in Q.judge(docs, rules).collect()}


def check(spark, texts):
    got = judged(spark, texts)
    for i, text in enumerate(texts):
        assert tuple(got[i][c] for c in Q.COUNTS) == by_hand(text), repr(text)


def test_counts_match_plain_python_on_odd_texts(spark):
    check(spark, [None, "", " \n\t", "a", "a b c d e", "a b c d e a b c d e", "x " * 40,
                  "one\none\n \n \none", "a\x0bb\x0cc d　e", "<b>#*$%&|</b>\r\nÄÖ é 🎉",
                  f"{PROSE} {PROSE}", "a a a a a a b", "1 2 3 4 5 6 2 3 4 5 6 7 3 4 5 6 7", PROSE * 3000])


@settings(max_examples=12, deadline=None)
@given(texts=st.lists(st.text(alphabet="ab \n#", max_size=80), min_size=1, max_size=40))
def test_counts_match_plain_python(spark, texts):
    check(spark, texts)


def test_each_rule_rejects_its_kind_and_prose_stays(spark):
    words = PROSE.split()
    got = judged(spark, [PROSE, " ".join(f"{w}***" for w in words), PROSE.upper(),
                         " ".join(str(i * 37) for i in range(40)),
                         " ".join(f"{w} {w}" for w in words), None, "too short"])
    assert [got[i]["rejected_by"] for i in range(7)] == [
        None, "symbols", "capitals", "not_letters", "stutter", "base", "base"]
    assert [got[i]["kept"] for i in range(7)] == [True] + [False] * 6


def test_prose_in_scripts_without_case_stays(spark):
    texts = ["النهر الهادئ يمر قرب المطاحن الحجرية القديمة حيث لم يعمل أحد منذ سنوات طويلة",
             "הנהר השקט מתפתל ליד טחנות אבן ישנות שבהן איש לא עבד כבר שנים רבות",
             "शांत नदी पुरानी पत्थर की चक्कियों के पास से मुड़ती है जहाँ वर्षों से किसी ने काम नहीं किया",
             "조용한 강은 오래된 돌 방앗간 옆을 지나 굽이쳐 흐르고 그곳에서는 여러 해 동안 아무도 일하지 않았다",
             "\n".join(f"安静的河流在第{n}座古老的石磨坊旁转弯,那里已经很多年没有人工作了。" for n in "一二三四五六七八九十百千")]
    got = judged(spark, texts + ["12 | 34 " * 3 + " ".join(str(i) for i in range(40))])
    assert [got[i]["rejected_by"] for i in range(6)] == [None] * 5 + ["not_letters"]


def test_order_does_not_change_the_verdict(spark):
    texts = [PROSE, PROSE.upper(), PROSE.replace(" ", " | "), "8 9 " * 30, None]
    forward, backward = judged(spark, texts), judged(spark, texts, Q.RULES[::-1])
    assert {i: r["kept"] for i, r in forward.items()} == {i: r["kept"] for i, r in backward.items()}


def test_rules_run_by_rejections_per_second():
    estimates = [Q.RuleEstimate(r.name, 1.0, 0.0) for r in Q.RULES]
    estimates[3] = Q.RuleEstimate(Q.RULES[3].name, 2.0, 0.5)
    estimates[1] = Q.RuleEstimate(Q.RULES[1].name, 1.0, 0.5)
    assert [r.name for r in Q.order_rules(estimates)][:3] == [
        Q.RULES[1].name, Q.RULES[3].name, Q.RULES[0].name]


def test_filter_keeps_columns_even_with_clashing_names(spark):
    docs = spark.createDataFrame([(1, PROSE, "x", 5), (2, None, None, None), (1, PROSE, "x", 5)],
                                 "doc_id long, text string, _text string, n_words int")
    kept = Q.filter_documents(docs)
    assert kept.columns == docs.columns
    assert kept.collect() == [(1, PROSE, "x", 5)] * 2
    assert Q.filter_documents(docs.limit(0)).count() == 0


def test_sample_is_spread_over_tasks(spark):
    docs = spark.range(50_000).selectExpr("id AS doc_id", "repeat('word ', 20) AS text").repartition(20)
    texts = Q.sampled(docs, "text", 2000)
    assert 1600 < texts.count() < 2400 and "SinglePartition" not in texts._jdf.queryExecution().toString()
    assert Q.sampled(docs.limit(30), "text", 2000).count() == 30 and Q.sampled(docs.limit(0), "text", 2000).count() == 0
