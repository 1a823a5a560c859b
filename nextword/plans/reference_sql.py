"""DuckDB SQL that states what the batch jobs return, used to test them.

Every constant is one self-contained statement over the raw tables
(``ngram_lines``, ``ngram_line_updates``, ``prediction_requests``,
``context_pairs``) registered as views. The common steps are shared as CTE
text: accepted records, trigram counts ``t``, pooled pair counts ``b``,
pooled word counts ``u``, the six counts ``s`` and the scores.

Doubles are rounded to nine places and ranks cast to BIGINT, so that results
compare exactly with Spark's despite last-bit differences in ``ln``.
"""

from __future__ import annotations

# Hebrew letters U+05D0..U+05EA as an RE2 class, and the line terminators
# (newline, carriage return, U+0085, U+2028, U+2029).
_TOK = r"[\x{05D0}-\x{05EA}]+"
_NOT_TERM = r"[^\n\r\x{85}\x{2028}\x{2029}]"

LINE_PASSES = (
    f"coalesce(regexp_full_match(value, '{_TOK} {_TOK} {_TOK}\\t[0-9]{{4}}\\t[0-9]+{_NOT_TERM}*'),"
    " false)"
)
COUNT_FIELD = "rtrim(split_part(value, chr(9), 3), ' ')"
LINE_ACCEPTED = (
    f"({LINE_PASSES} AND coalesce(regexp_full_match({COUNT_FIELD}, '[0-9]+'), false)"
    f" AND TRY_CAST({COUNT_FIELD} AS BIGINT) IS NOT NULL)"
)


def _opt_count(expr: str) -> str:
    return (f"CASE WHEN regexp_full_match(coalesce({expr}, ''), '[0-9]+') "
            f"THEN TRY_CAST({expr} AS BIGINT) END")


def _field(i: int) -> str:
    """Field i (1-based) of a line, null when absent."""
    return (f"CASE WHEN len(string_split(value, chr(9))) >= {i} "
            f"THEN string_split(value, chr(9))[{i}] END")


def records_cte(source: str = "ngram_lines", name: str = "records") -> str:
    """CTE of accepted typed records from a lines relation."""
    return f"""{name} AS (
  SELECT row_id,
         split_part(split_part(value, chr(9), 1), ' ', 1) AS w1,
         split_part(split_part(value, chr(9), 1), ' ', 2) AS w2,
         split_part(split_part(value, chr(9), 1), ' ', 3) AS w3,
         CAST(split_part(value, chr(9), 2) AS INTEGER) AS year,
         CAST({COUNT_FIELD} AS BIGINT) AS occurrences,
         {_opt_count(_field(4))} AS pages,
         {_opt_count(_field(5))} AS books
  FROM {source}
  WHERE {LINE_ACCEPTED})"""


def counts_ctes(records: str = "records", p: str = "") -> str:
    """CTEs ``{p}t`` (trigrams), ``{p}b`` (pairs), ``{p}u`` (words), ``{p}z`` (C0), ``{p}s``."""
    return f"""{p}t AS (SELECT w1, w2, w3, CAST(sum(occurrences) AS BIGINT) AS n FROM {records}
       GROUP BY 1, 2, 3),
{p}b AS (SELECT x, y, CAST(sum(n) AS BIGINT) AS n
      FROM (SELECT w1 AS x, w2 AS y, n FROM {p}t UNION ALL SELECT w2, w3, n FROM {p}t) GROUP BY 1, 2),
{p}u AS (SELECT w, CAST(sum(n) AS BIGINT) AS n
      FROM (SELECT w1 AS w, n FROM {p}t UNION ALL SELECT w2, n FROM {p}t
            UNION ALL SELECT w3, n FROM {p}t)
      GROUP BY 1),
{p}z AS (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS c0 FROM {p}t),
{p}s AS (SELECT t.w1, t.w2, t.w3, u3.n AS n1, b23.n AS n2, t.n AS n3, z.c0, u2.n AS c1,
             b12.n AS c2
      FROM {p}t t JOIN {p}b b12 ON b12.x = t.w1 AND b12.y = t.w2
             JOIN {p}b b23 ON b23.x = t.w2 AND b23.y = t.w3
             JOIN {p}u u2 ON u2.w = t.w2
             JOIN {p}u u3 ON u3.w = t.w3
             CROSS JOIN {p}z z)"""


COUNTS_CTES = counts_ctes()


def _weight(n: str, mode: str) -> str:
    if mode == "compat":
        return f"(ln({n} + 1) + 1 / (ln({n} + 1) + 2))"
    return f"((ln({n} + 1) + 1) / (ln({n} + 1) + 2))"


def scored_cte(mode: str = "compat", name: str = "scored", stats: str = "s") -> str:
    """CTE of every trigram of ``stats`` with ``k2, k3, prob`` under ``mode``."""
    return f"""{name} AS (
  SELECT *, k3 * (n3 / nullif(c2, 0)) + (1 - k3) * k2 * (n2 / nullif(c1, 0))
            + (1 - k3) * (1 - k2) * (n1 / nullif(c0, 0)) AS prob
  FROM (SELECT *, {_weight('n2', mode)} AS k2, {_weight('n3', mode)} AS k3 FROM {stats}))"""


def kept_cte(mode: str = "compat", name: str = "kept", scored: str = "scored") -> str:
    return f"""{name} AS (SELECT w1, w2, w3, prob FROM {scored}
  WHERE prob >= 0 AND prob <= 1 AND NOT isnan(prob))"""


def pipeline(mode: str = "compat", source: str = "ngram_lines") -> str:
    """All CTEs up to ``kept`` (kept scores) under ``mode``."""
    return (f"WITH {records_cte(source)},\n{COUNTS_CTES},\n{scored_cte(mode)},\n"
            f"{kept_cte(mode)}")


def _r(col: str) -> str:
    return f"round({col}, 9) AS {col}"


FILTER_TRIGRAM_LINES_SQL = f"SELECT row_id, value FROM ngram_lines WHERE {LINE_PASSES}"

PARSE_NGRAM_RECORDS_SQL = f"WITH {records_cte()} SELECT * FROM records"

TRIGRAM_COUNTS_SQL = f"WITH {records_cte()},\n{COUNTS_CTES}\nSELECT w1, w2, w3, n FROM t"

BIGRAM_COUNTS_SQL = f"WITH {records_cte()},\n{COUNTS_CTES}\nSELECT x, y, n FROM b"

UNIGRAM_COUNTS_SQL = f"WITH {records_cte()},\n{COUNTS_CTES}\nSELECT w, n FROM u"

CORPUS_TOTAL_SQL = f"WITH {records_cte()},\n{COUNTS_CTES}\nSELECT c0 FROM z"

TRIGRAM_STATS_SQL = (f"WITH {records_cte()},\n{COUNTS_CTES}\n"
                     "SELECT w1, w2, w3, n1, n2, n3, c0, c1, c2 FROM s")

SCORE_TRIGRAMS_SQL = (
    f"{pipeline('compat')}\nSELECT w1, w2, w3, n1, n2, n3, c0, c1, c2, "
    f"{_r('k2')}, {_r('k3')}, {_r('prob')} FROM scored")

SCORE_TRIGRAMS_PUBLISHED_SQL = (
    f"{pipeline('published')}\nSELECT w1, w2, w3, n1, n2, n3, c0, c1, c2, "
    f"{_r('k2')}, {_r('k3')}, {_r('prob')} FROM scored")

KNOWLEDGE_BASE_SQL = f"{pipeline('compat')}\nSELECT w1, w2, w3, {_r('prob')} FROM kept"

KNOWLEDGE_BASE_PUBLISHED_SQL = (
    f"{pipeline('published')}\nSELECT w1, w2, w3, {_r('prob')} FROM kept")

SORT_KNOWLEDGE_BASE_SQL = (
    f"{pipeline('compat')}\nSELECT w1, w2, w3, {_r('prob')}, "
    "row_number() OVER (ORDER BY w1, w2, prob DESC, w3) AS pos FROM kept")


def _top_k(mode: str, k: int = 5) -> str:
    return (f"{pipeline(mode)}\nSELECT w1, w2, w3, {_r('prob')}, CAST(rank AS BIGINT) AS rank FROM "
            "(SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS rank "
            f"FROM kept) WHERE rank <= {k}")


TOP_K_NEXT_WORDS_SQL = _top_k("compat")
TOP_K_NEXT_WORDS_PUBLISHED_SQL = _top_k("published")

_SUBGRAMS_SELECT = """SELECT row_id, g.gram_order, g.gram, w1, w2, w3, occurrences
FROM records, unnest([
  {'gram_order': 1, 'gram': w1}, {'gram_order': 1, 'gram': w2}, {'gram_order': 1, 'gram': w3},
  {'gram_order': 2, 'gram': w1 || ' ' || w2}, {'gram_order': 2, 'gram': w2 || ' ' || w3},
  {'gram_order': 3, 'gram': w1 || ' ' || w2 || ' ' || w3}, {'gram_order': 0, 'gram': ''}]) AS x(g)"""

EXPLODE_SUBGRAMS_SQL = f"WITH {records_cte()}\n{_SUBGRAMS_SELECT}"

GRAM_INDEX_CTES = f"""{records_cte()},
sub AS ({_SUBGRAMS_SELECT}),
tot AS (SELECT gram_order, gram, CAST(sum(occurrences) AS BIGINT) AS gram_total
        FROM sub GROUP BY 1, 2),
gidx AS (SELECT DISTINCT s.gram_order, s.gram, s.w1, s.w2, s.w3, tot.gram_total
         FROM sub s JOIN tot USING (gram_order, gram))"""

GRAM_TRIGRAM_INDEX_SQL = f"WITH {GRAM_INDEX_CTES}\nSELECT * FROM gidx"

DROPPED_SCORES_REPORT_SQL = (
    f"{pipeline('compat')}\nSELECT w1, w2, w3, n3, {_r('prob')}, CASE "
    "WHEN prob IS NULL OR isnan(prob) THEN 'undefined' WHEN prob < 0 THEN 'negative' "
    "ELSE 'above_one' END AS reason FROM scored "
    "WHERE NOT coalesce(prob >= 0 AND prob <= 1 AND NOT isnan(prob), false)")


def _ranked(kept: str = "kept", name: str = "ranked") -> str:
    return (f"{name} AS (SELECT *, CAST(row_number() OVER (PARTITION BY w1, w2 "
            f"ORDER BY prob DESC, w3) AS BIGINT) AS rank FROM {kept})")


_REQ = ("req AS (SELECT DISTINCT request_id, requested_at, w1, w2, coalesce(k, 5) AS k, next_word "
        "FROM prediction_requests WHERE w1 IS NOT NULL AND w2 IS NOT NULL)")

PREDICT_NEXT_WORDS_SQL = f"""{pipeline()},
{_ranked()},
ctx AS (SELECT DISTINCT w1, w2 FROM prediction_requests WHERE w1 IS NOT NULL AND w2 IS NOT NULL)
SELECT r.w1, r.w2, r.w3, {_r('prob')}, rank FROM ranked r JOIN ctx USING (w1, w2) WHERE rank <= 5"""

PREDICT_FOR_REQUESTS_SQL = f"""{pipeline()},
{_ranked()},
{_REQ}
SELECT request_id, req.w1, req.w2, w3, {_r('prob')}, rank
FROM req JOIN ranked USING (w1, w2) WHERE rank <= req.k"""


def _hits(kept: str = "kept", ranked: str = "ranked", name: str = "hits") -> str:
    return f"""{name} AS (
  SELECT q.request_id, q.k, s.hit
  FROM (SELECT * FROM req WHERE next_word IS NOT NULL) q
  LEFT JOIN (SELECT req.request_id,
                    max(CASE WHEN r.w3 = req.next_word THEN 1 ELSE 0 END) AS hit
             FROM req JOIN {ranked} r USING (w1, w2)
             WHERE r.rank <= req.k AND req.next_word IS NOT NULL GROUP BY 1) s
  USING (request_id))"""


PREDICTION_HIT_RATE_SQL = f"""{pipeline()},
{_ranked()},
{_REQ},
{_hits()}
SELECT CAST(k AS INTEGER) AS k, count(*) AS requests, count(hit) AS answered,
       CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits,
       round(coalesce(sum(hit), 0) / count(*), 9) AS hit_rate
FROM hits GROUP BY k"""

_DEMAND = """r AS (SELECT DISTINCT request_id, w1, w2 FROM prediction_requests),
c AS (SELECT w1, w2, count(*) AS n FROM r WHERE w1 IS NOT NULL AND w2 IS NOT NULL GROUP BY 1, 2),
seen AS (SELECT DISTINCT w1, w2 FROM t),
ans AS (SELECT DISTINCT w1, w2 FROM kept)"""

CONTEXT_COVERAGE_SQL = f"""{pipeline()},
{_DEMAND}
SELECT (SELECT count(*) FROM r) AS requests,
       (SELECT count(*) FROM r WHERE w1 IS NULL OR w2 IS NULL) AS null_context,
       (SELECT count(*) FROM c) AS contexts,
       (SELECT count(*) FROM c JOIN seen USING (w1, w2)) AS seen_contexts,
       (SELECT count(*) FROM c JOIN ans USING (w1, w2)) AS answered_contexts,
       (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM c JOIN ans USING (w1, w2))
         AS answered_requests"""

UNANSWERED_DEMAND_SQL = f"""{pipeline()},
{_DEMAND}
SELECT c.w1, c.w2, c.n AS requests, (seen.w1 IS NOT NULL) AS seen
FROM c LEFT JOIN seen ON seen.w1 = c.w1 AND seen.w2 = c.w2
WHERE NOT EXISTS (SELECT 1 FROM ans WHERE ans.w1 = c.w1 AND ans.w2 = c.w2)"""

_COMPARE = """p AS (SELECT DISTINCT a1, a2, b1, b2 FROM context_pairs),
sa AS (SELECT p.*, k.w3, k.prob AS prob_a FROM p JOIN kept k ON k.w1 = p.a1 AND k.w2 = p.a2),
sb AS (SELECT p.*, k.w3, k.prob AS prob_b FROM p JOIN kept k ON k.w1 = p.b1 AND k.w2 = p.b2),
cc AS (
  SELECT coalesce(sa.a1, sb.a1) AS a1, coalesce(sa.a2, sb.a2) AS a2,
         coalesce(sa.b1, sb.b1) AS b1, coalesce(sa.b2, sb.b2) AS b2,
         coalesce(sa.w3, sb.w3) AS w3, prob_a, prob_b,
         CASE WHEN prob_a IS NOT NULL AND prob_b IS NOT NULL THEN prob_a - prob_b END AS diff,
         (prob_a IS NOT NULL AND prob_b IS NOT NULL) AS shared
  FROM sa FULL OUTER JOIN sb
    ON sa.a1 IS NOT DISTINCT FROM sb.a1 AND sa.a2 IS NOT DISTINCT FROM sb.a2
   AND sa.b1 IS NOT DISTINCT FROM sb.b1 AND sa.b2 IS NOT DISTINCT FROM sb.b2 AND sa.w3 = sb.w3)"""

COMPARE_CONTEXTS_SQL = f"""{pipeline()},
{_COMPARE}
SELECT a1, a2, b1, b2, w3, {_r('prob_a')}, {_r('prob_b')}, {_r('diff')}, shared FROM cc"""

COMPARE_CONTEXTS_SUMMARY_SQL = f"""{pipeline()},
{_COMPARE},
agg AS (SELECT a1, a2, b1, b2, count(prob_a) AS ka, count(prob_b) AS kb,
               count(*) FILTER (WHERE shared) AS sh, sum(abs(diff)) AS ad
        FROM cc GROUP BY a1, a2, b1, b2)
SELECT p.a1, p.a2, p.b1, p.b2, coalesce(ka, 0) AS kept_a, coalesce(kb, 0) AS kept_b,
       coalesce(sh, 0) AS shared,
       round(CASE WHEN coalesce(ka, 0) + coalesce(kb, 0) - coalesce(sh, 0) > 0
             THEN coalesce(sh, 0) / (coalesce(ka, 0) + coalesce(kb, 0) - coalesce(sh, 0)) END, 9)
         AS overlap,
       round(coalesce(ad, 0), 9) AS abs_diff_sum
FROM p LEFT JOIN agg
  ON p.a1 IS NOT DISTINCT FROM agg.a1 AND p.a2 IS NOT DISTINCT FROM agg.a2
 AND p.b1 IS NOT DISTINCT FROM agg.b1 AND p.b2 IS NOT DISTINCT FROM agg.b2"""

_KEEP = "coalesce(prob >= 0 AND prob <= 1 AND NOT isnan(prob), false)"

BUILD_FUNNEL_STATS_SQL = f"""WITH {GRAM_INDEX_CTES},
{COUNTS_CTES},
{scored_cte()}
SELECT 'input_lines' AS metric, CAST(count(*) AS BIGINT) AS value FROM ngram_lines
UNION ALL SELECT 'passing_lines', count(*) FROM ngram_lines WHERE {LINE_PASSES}
UNION ALL SELECT 'accepted_records', count(*) FROM records
UNION ALL SELECT 'subgram_rows', 7 * count(*) FROM records
UNION ALL SELECT 'index_rows', count(*) FROM gidx
UNION ALL SELECT 'distinct_trigrams', count(*) FROM scored
UNION ALL SELECT 'kept', count(*) FROM scored WHERE {_KEEP}
UNION ALL SELECT 'dropped_negative', count(*) FROM scored WHERE prob < 0
UNION ALL SELECT 'dropped_above_one', count(*) FROM scored WHERE prob > 1
UNION ALL SELECT 'dropped_undefined', count(*) FROM scored WHERE prob IS NULL OR isnan(prob)"""

_BIN = " + ".join(f"CAST(prob >= CAST({i} AS DOUBLE) / 10 AS INTEGER)" for i in range(1, 10))

SCORE_HISTOGRAM_SQL = f"""{pipeline()},
kb_bins AS (SELECT {_BIN} AS bin FROM kept)
SELECT CAST(b.range AS INTEGER) AS bin, round(b.range / 10, 9) AS lower,
       round((b.range + 1) / 10, 9) AS upper, count(k.bin) AS trigrams
FROM range(10) b LEFT JOIN kb_bins k ON k.bin = b.range GROUP BY b.range"""

SCORE_TIES_REPORT_SQL = f"""{pipeline()}
SELECT w1, w2, {_r('prob')}, count(*) AS trigrams, min(w3) AS first_w3
FROM kept GROUP BY w1, w2, prob HAVING count(*) >= 2"""

RECORDS_PER_YEAR_SQL = f"""WITH {records_cte()}
SELECT year, count(*) AS records, CAST(sum(occurrences) AS BIGINT) AS occurrences,
       count(DISTINCT w1 || ' ' || w2 || ' ' || w3) AS distinct_trigrams
FROM records GROUP BY year"""

COUNT_INVARIANTS_SQL = f"""WITH {records_cte()},
{COUNTS_CTES},
agg AS (SELECT (SELECT count(*) FROM records) AS records, (SELECT count(*) FROM t) AS trigrams,
               (SELECT c0 FROM z) AS c0,
               (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM u) AS unigram_sum,
               (SELECT CAST(coalesce(sum(n), 0) AS BIGINT) FROM b) AS bigram_sum,
               (SELECT count(*) FROM s) AS stats_rows,
               (SELECT coalesce(bool_and(n3 <= c2 AND n3 <= n2 AND n2 <= c1), true) FROM s)
                 AS order_law)
SELECT records, trigrams, c0, unigram_sum, bigram_sum, stats_rows,
       unigram_sum = 3 * c0 AS unigram_law, bigram_sum = 2 * c0 AS bigram_law,
       stats_rows = trigrams AS stats_law, order_law
FROM agg"""

DELETED_INTERPOLATION_WEIGHTS_SQL = f"""WITH {records_cte()},
{COUNTS_CTES},
d AS (SELECT n3, coalesce((n3 - 1) / nullif(c2 - 1, 0), 0) AS r3,
             coalesce((n2 - 1) / nullif(c1 - 1, 0), 0) AS r2,
             coalesce((n1 - 1) / nullif(c0 - 1, 0), 0) AS r1
      FROM s WHERE n3 > 0),
w AS (SELECT coalesce(sum(CASE WHEN r3 >= r2 AND r3 >= r1 THEN n3 ELSE 0 END), 0) AS s3,
             coalesce(sum(CASE WHEN NOT (r3 >= r2 AND r3 >= r1) AND r2 >= r1 THEN n3 ELSE 0 END),
                      0) AS s2,
             coalesce(sum(CASE WHEN NOT (r3 >= r2 AND r3 >= r1) AND NOT (r2 >= r1) THEN n3
                          ELSE 0 END), 0) AS s1
      FROM d)
SELECT round(CASE WHEN s1 + s2 + s3 > 0 THEN s1 / (s1 + s2 + s3) ELSE 0 END, 9) AS l1,
       round(CASE WHEN s1 + s2 + s3 > 0 THEN s2 / (s1 + s2 + s3) ELSE 0 END, 9) AS l2,
       round(CASE WHEN s1 + s2 + s3 > 0 THEN s3 / (s1 + s2 + s3) ELSE 0 END, 9) AS l3
FROM w"""

DROPPED_TOP_CONTINUATION_SQL = f"""{pipeline()},
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY n3 DESC, w3) AS r
                       FROM scored) WHERE r = 1),
kc AS (SELECT w1, w2, count(*) FILTER (WHERE {_KEEP}) AS kept FROM scored GROUP BY 1, 2)
SELECT top.w1, top.w2, top.w3, n3, {_r('prob')}, kept
FROM top JOIN kc USING (w1, w2) WHERE NOT {_KEEP}"""

CONTEXT_FANOUT_SQL = f"""{pipeline()}
SELECT w1, w2, count(*) AS observed, count(*) FILTER (WHERE {_KEEP}) AS kept,
       round(sum(prob) FILTER (WHERE {_KEEP}), 9) AS prob_sum,
       round(max(prob) FILTER (WHERE {_KEEP}), 9) AS prob_max
FROM scored GROUP BY w1, w2"""

COMPARE_WEIGHT_MODES_SQL = f"""WITH {records_cte()},
{COUNTS_CTES},
{scored_cte('compat', 'sc')},
{scored_cte('published', 'sp')}
SELECT sc.w1, sc.w2, sc.w3, round(sc.prob, 9) AS prob_compat,
       round(sp.prob, 9) AS prob_published,
       coalesce(sc.prob >= 0 AND sc.prob <= 1 AND NOT isnan(sc.prob), false) AS kept_compat,
       coalesce(sp.prob >= 0 AND sp.prob <= 1 AND NOT isnan(sp.prob), false) AS kept_published
FROM sc JOIN sp USING (w1, w2, w3)"""


def _top1(kept: str, col: str) -> str:
    return (f"(SELECT w1, w2, w3 AS {col} FROM (SELECT *, row_number() OVER (PARTITION BY w1, w2 "
            f"ORDER BY prob DESC, w3) AS r FROM {kept}) WHERE r = 1)")


TOP1_AGREEMENT_BETWEEN_MODES_SQL = f"""WITH {records_cte()},
{COUNTS_CTES},
{scored_cte('compat', 'sc')},
{scored_cte('published', 'sp')},
{kept_cte('compat', 'kc', 'sc')},
{kept_cte('published', 'kp', 'sp')}
SELECT coalesce(a.w1, b.w1) AS w1, coalesce(a.w2, b.w2) AS w2, top_compat, top_published,
       coalesce(top_compat = top_published, false) AS agree
FROM {_top1('kc', 'top_compat')} a FULL OUTER JOIN {_top1('kp', 'top_published')} b
  ON a.w1 = b.w1 AND a.w2 = b.w2"""

TOP_WORDS_SQL = f"""WITH {records_cte()},
{COUNTS_CTES}
SELECT CAST(rank AS INTEGER) AS rank, w, n FROM (
  SELECT *, row_number() OVER (ORDER BY n DESC, w) AS rank FROM u) WHERE rank <= 100"""

TOP_CONTEXTS_SQL = f"""{pipeline()},
top AS (SELECT * FROM (SELECT *, row_number() OVER (ORDER BY n DESC, x, y) AS rank FROM b)
        WHERE rank <= 100)
SELECT CAST(rank AS INTEGER) AS rank, x, y, n,
       (SELECT count(*) FROM kept WHERE kept.w1 = top.x AND kept.w2 = top.y) AS kept
FROM top"""

DUPLICATE_LINES_REPORT_SQL = f"""SELECT value, count(*) AS copies, min(row_id) AS first_row_id,
       {LINE_ACCEPTED} AS accepted
FROM ngram_lines WHERE value IS NOT NULL GROUP BY value HAVING count(*) >= 2"""

INT32_OVERFLOW_CHECK_SQL = f"""WITH {GRAM_INDEX_CTES}
SELECT 'record' AS kind, 3 AS gram_order, w1 || ' ' || w2 || ' ' || w3 AS gram,
       occurrences AS total, row_id
FROM records WHERE occurrences > 2147483647
UNION ALL
SELECT 'gram', gram_order, gram, gram_total, NULL FROM tot WHERE gram_total > 2147483647"""

_TRI_RE = f"{_TOK} {_TOK} {_TOK}"

REJECTED_LINES_BY_REASON_SQL = f"""SELECT reason, count(*) AS lines FROM (
  SELECT CASE
    WHEN value IS NULL OR value = '' THEN 'null_or_empty'
    WHEN regexp_matches(value, '[\\n\\r\\x{{85}}\\x{{2028}}\\x{{2029}}]') THEN 'line_terminator'
    WHEN len(string_split(value, chr(9))) < 3 THEN 'too_few_fields'
    WHEN NOT regexp_full_match(split_part(value, chr(9), 1), '{_TRI_RE}') THEN 'bad_trigram'
    WHEN NOT regexp_full_match(split_part(value, chr(9), 2), '[0-9]{{4}}') THEN 'bad_year'
    WHEN NOT regexp_full_match({COUNT_FIELD}, '[0-9]+')
         OR TRY_CAST({COUNT_FIELD} AS BIGINT) IS NULL THEN 'bad_count'
  END AS reason FROM ngram_lines) WHERE reason IS NOT NULL GROUP BY reason"""

QUARANTINE_REJECTED_LINES_SQL = (
    f"SELECT row_id, value FROM ngram_lines WHERE NOT coalesce({LINE_ACCEPTED}, false)")

GREEDY_PHRASE_COMPLETION_SQL = pipeline().replace("WITH ", "WITH RECURSIVE ", 1) + """,
best AS (SELECT w1, w2, w3 FROM (SELECT *, row_number() OVER (PARTITION BY w1, w2
         ORDER BY prob DESC, w3) AS r FROM kept) WHERE r = 1),
ctx AS (SELECT DISTINCT w1, w2 FROM prediction_requests WHERE w1 IS NOT NULL AND w2 IS NOT NULL),
walk(w1, w2, x, y, completion, steps) AS (
  SELECT w1, w2, w1, w2, CAST([] AS VARCHAR[]), 0 FROM ctx
  UNION ALL
  SELECT walk.w1, walk.w2, walk.y, best.w3, list_append(walk.completion, best.w3), walk.steps + 1
  FROM walk JOIN best ON best.w1 = walk.x AND best.w2 = walk.y WHERE walk.steps < 5)
SELECT w1, w2, completion, CAST(len(completion) AS INTEGER) AS length FROM (
  SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY steps DESC) AS r FROM walk)
WHERE r = 1"""

CONTEXT_REACHABILITY_SQL = pipeline().replace("WITH ", "WITH RECURSIVE ", 1) + """,
src AS (SELECT DISTINCT a1 AS s1, a2 AS s2 FROM context_pairs
        WHERE a1 IS NOT NULL AND a2 IS NOT NULL),
walk(s1, s2, x, y, hops) AS (
  SELECT s1, s2, s1, s2, 0 FROM src
  UNION
  SELECT walk.s1, walk.s2, k.w2, k.w3, walk.hops + 1
  FROM walk JOIN kept k ON k.w1 = walk.x AND k.w2 = walk.y WHERE walk.hops < 3)
SELECT s1 AS src_w1, s2 AS src_w2, x AS w1, y AS w2, CAST(min(hops) AS INTEGER) AS hops
FROM walk WHERE hops >= 1 GROUP BY s1, s2, x, y"""

YEAR_SPLIT_EVALUATION_SQL = f"""WITH {records_cte()},
train AS (SELECT * FROM records WHERE year < 1990),
{counts_ctes('train')},
{scored_cte()},
{kept_cte()},
best AS (SELECT w1, w2, w3 AS predicted FROM (SELECT *, row_number() OVER (PARTITION BY w1, w2
         ORDER BY prob DESC, w3) AS r FROM kept) WHERE r = 1),
test AS (SELECT * FROM records WHERE year >= 1990),
j AS (SELECT test.*, best.predicted FROM test LEFT JOIN best USING (w1, w2))
SELECT CAST(coalesce(sum(occurrences), 0) AS BIGINT) AS test_occurrences,
       CAST(coalesce(sum(occurrences) FILTER (WHERE predicted IS NOT NULL), 0) AS BIGINT)
         AS answered,
       CAST(coalesce(sum(occurrences) FILTER (WHERE predicted = w3), 0) AS BIGINT) AS hits,
       round(coalesce(sum(occurrences) FILTER (WHERE predicted = w3), 0)
             / nullif(coalesce(sum(occurrences), 0), 0), 9) AS hit_rate
FROM j"""

WEIGHT_MODE_HIT_RATES_SQL = f"""WITH {records_cte()},
{COUNTS_CTES},
{scored_cte('compat', 'sc')},
{scored_cte('published', 'sp')},
{kept_cte('compat', 'kc', 'sc')},
{kept_cte('published', 'kp', 'sp')},
{_ranked('kc', 'rc')},
{_ranked('kp', 'rp')},
{_REQ},
{_hits('kc', 'rc', 'hc')},
{_hits('kp', 'rp', 'hp')},
m AS (SELECT 'compat' AS mode, count(*) AS requests, CAST(coalesce(sum(hit), 0) AS BIGINT) AS hits
      FROM hc
      UNION ALL
      SELECT 'published', count(*), CAST(coalesce(sum(hit), 0) AS BIGINT) FROM hp),
r AS (SELECT mode, requests, hits, hits / nullif(requests, 0) AS hit_rate FROM m),
best AS (SELECT coalesce(max(hit_rate) FILTER (WHERE mode = 'compat')
                         > max(hit_rate) FILTER (WHERE mode = 'published'), false) AS compat_wins
         FROM r)
SELECT mode, requests, hits, round(hit_rate, 9) AS hit_rate,
       CASE WHEN mode = 'compat' THEN compat_wins ELSE NOT compat_wins END AS chosen
FROM r, best"""

_MERGED = """lat AS (SELECT row_id, value, delivered_at FROM (
          SELECT *, row_number() OVER (PARTITION BY row_id ORDER BY delivered_at DESC) AS r
          FROM ngram_line_updates) WHERE r = 1),
merged AS (SELECT coalesce(l.row_id, u.row_id) AS row_id,
                  CASE WHEN u.row_id IS NOT NULL THEN u.value ELSE l.value END AS value,
                  CASE WHEN u.row_id IS NOT NULL THEN 'update' ELSE 'corpus' END AS source,
                  u.delivered_at
           FROM ngram_lines l FULL OUTER JOIN lat u ON l.row_id = u.row_id)"""

MERGE_LINE_UPDATES_SQL = f"WITH {_MERGED}\nSELECT row_id, value, source, delivered_at FROM merged"

REFRESH_KNOWLEDGE_BASE_SQL = f"""WITH {_MERGED},
{records_cte('merged')},
{COUNTS_CTES},
{scored_cte()},
{kept_cte()}
SELECT w1, w2, w3, {_r('prob')} FROM kept"""

KNOWLEDGE_BASE_DIFF_AFTER_UPDATES_SQL = f"""WITH {_MERGED},
{records_cte()},
{COUNTS_CTES},
{scored_cte()},
{kept_cte()},
{records_cte('merged', 'm_records')},
{counts_ctes('m_records', 'm_')},
{scored_cte('compat', 'm_scored', 'm_s')},
{kept_cte('compat', 'm_kept', 'm_scored')}
SELECT coalesce(a.w1, b.w1) AS w1, coalesce(a.w2, b.w2) AS w2, coalesce(a.w3, b.w3) AS w3,
       round(a.prob, 9) AS prob_before, round(b.prob, 9) AS prob_after,
       CASE WHEN a.prob IS NULL THEN 'added' WHEN b.prob IS NULL THEN 'removed' ELSE 'kept' END
         AS status
FROM kept a FULL OUTER JOIN m_kept b ON a.w1 = b.w1 AND a.w2 = b.w2 AND a.w3 = b.w3"""

RANKED_KNOWLEDGE_BASE_SQL = f"""{pipeline()},
{_ranked()}
SELECT w1, w2, w3, {_r('prob')}, rank FROM ranked"""

BEAM_PHRASE_COMPLETION_SQL = f"""{pipeline()},
src AS (SELECT DISTINCT w1 AS a, w2 AS b FROM (
          SELECT a1 AS w1, a2 AS w2 FROM context_pairs UNION ALL SELECT b1, b2 FROM context_pairs)
        WHERE w1 IS NOT NULL AND w2 IS NOT NULL),
paths AS (SELECT src.a, src.b, k1.w3 AS x, k2.w3 AS y, k3.w3 AS z,
                 k1.prob * k2.prob * k3.prob AS score
          FROM src JOIN kept k1 ON k1.w1 = src.a AND k1.w2 = src.b
                   JOIN kept k2 ON k2.w1 = src.b AND k2.w2 = k1.w3
                   JOIN kept k3 ON k3.w1 = k1.w3 AND k3.w2 = k2.w3)
SELECT a AS w1, b AS w2, CAST(rank AS INTEGER) AS rank, [x, y, z] AS words,
       round(score, 9) AS score
FROM (SELECT *, row_number() OVER (PARTITION BY a, b ORDER BY score DESC, x, y, z) AS rank
      FROM paths) WHERE rank <= 3"""

_LISTED = """listed AS (SELECT DISTINCT w1, w2 FROM (SELECT a1 AS w1, a2 AS w2 FROM context_pairs
           UNION ALL SELECT b1, b2 FROM context_pairs) WHERE w1 IS NOT NULL AND w2 IS NOT NULL)"""

CONTEXT_LOOKUP_SQL = f"""{pipeline()}, {_LISTED},
ranked AS (SELECT *, row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS rank FROM kept)
SELECT w1, w2, w3, {_r('prob')}, rank FROM ranked SEMI JOIN listed USING (w1, w2)"""

SIMILAR_CONTEXTS_SQL = f"""{pipeline()}, {_LISTED},
sizes AS (SELECT w1, w2, count(*) AS n FROM kept GROUP BY 1, 2),
pairs AS (SELECT q.w1, q.w2, o.w1 AS other_w1, o.w2 AS other_w2, count(*) AS shared
          FROM listed JOIN kept q USING (w1, w2) JOIN kept o ON o.w3 = q.w3 AND (o.w1 <> q.w1 OR o.w2 <> q.w2)
          GROUP BY ALL),
alike AS (SELECT p.*, shared / (a.n + b.n - shared) AS overlap
             FROM pairs p JOIN sizes a USING (w1, w2) JOIN sizes b ON b.w1 = other_w1 AND b.w2 = other_w2)
SELECT w1, w2, row_number() OVER (PARTITION BY w1, w2 ORDER BY overlap DESC, shared DESC, other_w1, other_w2) AS rank,
       other_w1, other_w2, shared, {_r('overlap')}
FROM alike QUALIFY rank <= 10"""

SUGGEST_FOR_EVERY_CONTEXT_SQL = f"""{pipeline('published')},
asked AS (SELECT DISTINCT w1, w2 FROM prediction_requests WHERE w1 IS NOT NULL AND w2 IS NOT NULL),
unseen AS (SELECT * FROM asked ANTI JOIN t USING (w1, w2)),
after_word AS (SELECT b.x AS w2, b.y AS w3,
                0.5 * {_weight('b.n', 'published')} * (b.n / nullif(u2.n, 0))
                + 0.5 * (1 - {_weight('b.n', 'published')}) * (u3.n / nullif(z.c0, 0)) AS prob
         FROM b JOIN u u2 ON u2.w = b.x JOIN u u3 ON u3.w = b.y CROSS JOIN z),
every AS (SELECT w1, w2, w3, prob, true AS seen FROM kept SEMI JOIN asked USING (w1, w2)
          UNION ALL SELECT w1, w2, w3, prob, false FROM unseen JOIN after_word USING (w2) WHERE prob BETWEEN 0 AND 1)
SELECT w1, w2, w3, {_r('prob')}, row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) AS rank, seen
FROM every QUALIFY rank <= 5"""

SESSION_COMPLETION_ACCURACY_SQL = f"""{pipeline()},
best AS (SELECT w1, w2, w3 FROM kept QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY prob DESC, w3) = 1),
typed AS (SELECT r.*, coalesce(w3 = next_word, false) AS hit
          FROM (SELECT DISTINCT * FROM prediction_requests WHERE next_word IS NOT NULL) r LEFT JOIN best USING (w1, w2)),
runs AS (SELECT *, sum(CASE WHEN hit THEN 0 ELSE 1 END) OVER (PARTITION BY session_id ORDER BY requested_at, request_id) AS run
         FROM typed),
sums AS (SELECT session_id, run, count(*) AS n, count_if(hit) AS hits FROM runs GROUP BY 1, 2)
SELECT session_id, CAST(sum(n) AS BIGINT) AS typed, CAST(sum(hits) AS BIGINT) AS predicted, max(hits) AS longest_run
FROM sums GROUP BY 1"""

NEXT_WORD_CHANGES_BY_CENTURY_SQL = f"""WITH {records_cte()},
r AS (SELECT *, year // 100 * 100 AS c FROM records),
t AS (SELECT c, w1, w2, w3, sum(occurrences) AS n FROM r GROUP BY ALL),
b AS (SELECT c, x, y, sum(n) AS n FROM (SELECT c, w1 AS x, w2 AS y, n FROM t UNION ALL SELECT c, w2, w3, n FROM t) GROUP BY ALL),
u AS (SELECT c, w, sum(n) AS n FROM (SELECT c, unnest([w1, w2, w3]) AS w, n FROM t) GROUP BY ALL),
z AS (SELECT c, sum(n) AS c0 FROM t GROUP BY 1),
s AS (SELECT t.c, t.w1, t.w2, t.w3, u3.n AS n1, b23.n AS n2, t.n AS n3, z.c0, u2.n AS c1, b12.n AS c2
      FROM t JOIN b b12 ON b12.c = t.c AND b12.x = t.w1 AND b12.y = t.w2
      JOIN b b23 ON b23.c = t.c AND b23.x = t.w2 AND b23.y = t.w3
      JOIN u u2 ON u2.c = t.c AND u2.w = t.w2 JOIN u u3 ON u3.c = t.c AND u3.w = t.w3 JOIN z ON z.c = t.c),
{scored_cte('published')},
best AS (SELECT w1, w2, CAST(c AS INTEGER) AS century, w3 AS word, prob FROM scored WHERE prob BETWEEN 0 AND 1
         QUALIFY row_number() OVER (PARTITION BY w1, w2, c ORDER BY prob DESC, w3) = 1),
steps AS (SELECT *, lag(century) OVER o AS previous_century, lag(word) OVER o AS previous_word, lag(prob) OVER o AS previous_prob
          FROM best WINDOW o AS (PARTITION BY w1, w2 ORDER BY century))
SELECT w1, w2, century, word, {_r('prob')}, previous_century, previous_word, {_r('previous_prob')}
FROM steps WHERE previous_word <> word"""

NEXT_WORD_PROBABILITIES_SQL = f"""WITH {records_cte()},
t AS (SELECT w1, w2, w3, sum(occurrences) AS n FROM records GROUP BY ALL HAVING n > 0),
v AS (SELECT w2, w3, count(*) AS v FROM t GROUP BY ALL),
word AS (SELECT w3, count(*) / (SELECT count(*) FROM v) AS p FROM v GROUP BY 1),
pair AS (SELECT w2, w3, (greatest(v - 0.75, 0) + 0.75 * count(*) OVER b * p) / sum(v) OVER b AS p
         FROM v JOIN word USING (w3) WINDOW b AS (PARTITION BY w2)),
tri AS (SELECT w1, w2, w3, (greatest(n - 0.75, 0) + 0.75 * count(*) OVER c * p) / sum(n) OVER c AS prob,
               0.75 * count(*) OVER c / sum(n) OVER c AS fallback
        FROM t JOIN pair USING (w2, w3) WINDOW c AS (PARTITION BY w1, w2))
SELECT w1, w2, w3, {_r('prob')}, {_r('fallback')} FROM tri"""

KEYSTROKE_SAVINGS_SQL = f"""{pipeline()},
typed AS (SELECT DISTINCT request_id, w1, w2, next_word, coalesce(k, 5) AS k FROM prediction_requests
          WHERE w1 IS NOT NULL AND w2 IS NOT NULL AND next_word <> ''),
steps AS (SELECT *, unnest(range(0, length(next_word))) AS p FROM typed),
shown AS (SELECT s.request_id, s.p, o.w3 = s.next_word AS meant,
                 row_number() OVER (PARTITION BY s.request_id, s.p ORDER BY o.prob DESC, o.w3) AS rank, s.k
          FROM steps s JOIN kept o ON o.w1 = s.w1 AND o.w2 = s.w2 AND left(o.w3, s.p) = left(s.next_word, s.p)),
picked AS (SELECT request_id, min(p) + 1 AS cost FROM shown WHERE meant AND rank <= k GROUP BY 1),
sums AS (SELECT k, count(*) AS requests, CAST(sum(length(next_word)) AS BIGINT) AS letters,
                CAST(sum(coalesce(cost, length(next_word))) AS BIGINT) AS keystrokes
         FROM typed LEFT JOIN picked USING (request_id) GROUP BY 1)
SELECT *, round(1 - keystrokes / letters, 9) AS savings FROM sums"""

LEARN_FROM_TYPED_WORDS_SQL = f"""WITH {records_cte(name='corpus_records')},
records AS (SELECT w1, w2, w3, occurrences FROM corpus_records UNION ALL
            SELECT w1, w2, next_word, 1 FROM (SELECT DISTINCT request_id, w1, w2, next_word FROM prediction_requests)
            WHERE regexp_full_match(w1, '{_TOK}') AND regexp_full_match(w2, '{_TOK}') AND regexp_full_match(next_word, '{_TOK}')),
{COUNTS_CTES},
{scored_cte()},
{kept_cte()}
SELECT w1, w2, w3, {_r('prob')} FROM kept"""

RELEASE_KNOWLEDGE_BASE_SQL = f"""WITH {_MERGED},
{records_cte()},
{COUNTS_CTES},
{scored_cte()},
{kept_cte()},
{records_cte('merged', 'm_records')},
{counts_ctes('m_records', 'm_')},
{scored_cte('compat', 'm_scored', 'm_s')},
{kept_cte('compat', 'm_kept', 'm_scored')},
versions AS (SELECT 'live' AS version, * FROM kept UNION ALL SELECT 'candidate', * FROM m_kept),
ranked AS (SELECT *, row_number() OVER (PARTITION BY version, w1, w2 ORDER BY prob DESC, w3) AS rank FROM versions),
hits AS (SELECT count_if(version = 'live') AS live, count_if(version = 'candidate') AS candidate
         FROM (SELECT DISTINCT request_id, w1, w2, next_word, k FROM prediction_requests) q
         JOIN ranked r ON r.w1 = q.w1 AND r.w2 = q.w2 AND r.w3 = q.next_word AND r.rank <= coalesce(q.k, 5))
SELECT w1, w2, w3, {_r('prob')} FROM versions, hits
WHERE version = CASE WHEN hits.candidate >= hits.live THEN 'candidate' ELSE 'live' END"""
