"""Reference SQL (DuckDB dialect) stating what the jobs return, for tests.

Each constant is one self-contained query over the tables registered as views under their
own names. They share fragments: decoding raw messages, validating them and scoring text with
a stored model, written independently of the Spark code.
"""

from __future__ import annotations

from moodwire.functions.text import WHITESPACE
from moodwire.functions.timestamps import ISO_EVENT_TIME

_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)
_UTF8_HEX = "|".join([
    r"[0-7][0-9A-F]", r"(?:C[2-9A-F]|D[0-9A-F])[89AB][0-9A-F]", r"E0[AB][0-9A-F][89AB][0-9A-F]",
    r"(?:E[1-9A-CEF])[89AB][0-9A-F][89AB][0-9A-F]", r"ED[89][0-9A-F][89AB][0-9A-F]",
    r"F0(?:9[0-9A-F]|[AB][0-9A-F])[89AB][0-9A-F][89AB][0-9A-F]",
    r"F[1-3][89AB][0-9A-F][89AB][0-9A-F][89AB][0-9A-F]", r"F48[0-9A-F][89AB][0-9A-F][89AB][0-9A-F]"])


def _strip(x: str) -> str:
    return f"trim({x}, {_WS})"


def _repair(blob: str) -> str:
    return f"decode(unhex(regexp_replace(hex({blob}), '({_UTF8_HEX})|[0-9A-F]{{2}}', '\\1', 'g')))"


_PAT = ISO_EVENT_TIME.removeprefix("^").removesuffix(r"\z")


def _event_time(ts: str) -> str:
    def g(i: int) -> str:
        return f"regexp_extract({ts}, '{_PAT}', {i})"

    canon = (f"{g(1)} || 'T' || {g(2)} || ':' || coalesce(nullif({g(3)}, ''), '00') || '.' || rpad({g(4)}, 6, '0') || "
             f"CASE WHEN {g(5)} IN ('', 'Z') THEN '+00:00' ELSE {g(5)} END")
    return (f"CASE WHEN regexp_full_match({ts}, '{_PAT}') THEN "
            f"try_strptime({canon}, '%Y-%m-%dT%H:%M:%S.%f%z') END")


def _tokens(text: str) -> str:
    return f"regexp_extract_all(lower(coalesce({text}, '')), '[\\p{{L}}\\p{{N}}_]{{2,}}')"


def _bucket(tok: str, b: str) -> str:
    return f"(('0x' || substr(md5({tok}), 1, 8))::BIGINT % {b})"


# Decoded raw messages: one row per message, six fields null unless the value is a UTF-8 JSON object.
DECODED_CTE = """
_s AS (SELECT *, try(decode(value)) AS _txt FROM raw_messages),
_j AS (SELECT *, CASE WHEN _txt IS NOT NULL AND json_valid(_txt) AND json_type(_txt::JSON) = 'OBJECT'
                      THEN _txt::JSON END AS _obj FROM _s),
decoded AS (
  SELECT msg_id, partition, "offset", broker_ts, value,
         json_extract_string(_obj, '$.event_id') AS event_id,
         json_extract_string(_obj, '$.customer_id') AS customer_id,
         json_extract_string(_obj, '$.text') AS text,
         json_extract_string(_obj, '$.channel') AS channel,
         json_extract_string(_obj, '$.timestamp_utc') AS timestamp_utc,
         CASE WHEN json_type(_obj, '$.metadata') = 'OBJECT' THEN json_extract(_obj, '$.metadata') END AS metadata_json
  FROM _j)"""

VALIDATED_CTE = DECODED_CTE + f""",
validated AS (
  SELECT *, {_event_time('timestamp_utc')} AS event_time,
         coalesce(channel, 'app') AS vchannel
  FROM decoded),
checked AS (
  SELECT *, list_filter([CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
                         CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
                         CASE WHEN text IS NULL THEN 'missing_text' END,
                         CASE WHEN event_time IS NULL THEN 'bad_timestamp' END], lambda x: x IS NOT NULL) AS errors
  FROM validated)"""


def scored_cte(src: str, key: str, version: str = "hash-lr-v1", name: str = "scored") -> str:
    """Score ``src(key, text, ...)`` with a stored model into CTE ``name``."""
    return f"""
{name}_m AS (SELECT * FROM model_versions WHERE model_version = '{version}'),
{name}_w AS (SELECT DISTINCT bucket, weight FROM hash_weights WHERE model_version = '{version}'),
{name}_t AS (SELECT {key} AS _k, {_tokens('text')} AS toks FROM {src}),
{name}_x AS (SELECT _k, unnest(toks) AS tok FROM {name}_t),
{name}_s AS (SELECT x._k, sum(coalesce(w.weight, 0)) AS s
             FROM {name}_x x CROSS JOIN {name}_m m
             LEFT JOIN {name}_w w ON w.bucket = {_bucket('x.tok', 'm.num_buckets')} GROUP BY x._k),
{name}_p AS (SELECT t._k, len(t.toks) AS n_tokens, m.model_version AS mv, m.pos_threshold AS pt, m.neg_threshold AS nt,
                    1.0 / (1.0 + exp(-(CASE WHEN len(t.toks) = 0 THEN m.intercept
                                           ELSE m.intercept + coalesce(s.s, 0) / (m.weight_scale * sqrt(len(t.toks))) END))) AS p_pos
             FROM {name}_t t CROSS JOIN {name}_m m LEFT JOIN {name}_s s ON s._k = t._k),
{name} AS (SELECT _k, n_tokens, p_pos,
                  CASE WHEN p_pos >= pt THEN 'positive' WHEN p_pos <= nt THEN 'negative' ELSE 'neutral' END AS sentiment_label,
                  CASE WHEN p_pos >= pt THEN 1 WHEN p_pos <= nt THEN -1 ELSE 0 END AS sentiment_score,
                  greatest(p_pos, 1 - p_pos) AS confidence, mv AS model_version
           FROM {name}_p)"""


PARSED_CORPUS_CTE = f"""
_lines AS (SELECT line_id, source_file, line, {_strip(_repair('line'))} AS st FROM corpus_lines),
_lab AS (SELECT *, CASE WHEN starts_with(st, '__label__1') THEN 'negative'
                        WHEN starts_with(st, '__label__2') THEN 'positive' END AS label FROM _lines),
parsed AS (SELECT line_id, source_file, {_strip('substr(st, 11)')} AS text, label FROM _lab WHERE label IS NOT NULL)"""

SCANNED_CORPUS_LINES = f"SELECT line_id, {_repair('line')} AS value FROM corpus_lines"

PARSED_CORPUS_LINES = f"WITH {PARSED_CORPUS_CTE} SELECT line_id, text, label FROM parsed"

CORPUS_BALANCE_PER_FILE = f"""WITH {PARSED_CORPUS_CTE}
SELECT source_file, count(*) AS lines,
       count(*) FILTER (WHERE try(decode(line)) IS NULL) AS repaired,
       count(*) FILTER (WHERE st = '') AS blank,
       count(*) FILTER (WHERE st <> '' AND label IS NULL) AS unlabelled,
       count(*) FILTER (WHERE label = 'negative') AS negative,
       count(*) FILTER (WHERE label = 'positive') AS positive,
       count(*) FILTER (WHERE label IS NOT NULL AND {_strip('substr(st, 11)')} = '') AS empty_text
FROM _lab GROUP BY source_file"""

CLEANED_REVIEWS = f"""SELECT row_id, {_strip('text')} AS text, customer_id, channel FROM review_rows
WHERE text IS NOT NULL AND {_strip('text')} <> ''"""

DECODED_MESSAGES = f"""WITH {DECODED_CTE}
SELECT msg_id, event_id, customer_id, text, channel, timestamp_utc,
       metadata_json::MAP(VARCHAR, VARCHAR) AS metadata FROM decoded"""

VALIDATED_MESSAGES = f"""WITH {VALIDATED_CTE}
SELECT msg_id, event_id, customer_id, text, vchannel AS channel, event_time, errors, len(errors) = 0 AS is_valid FROM checked"""

QUARANTINED_MESSAGES = f"""WITH {VALIDATED_CTE}
SELECT msg_id, errors FROM checked WHERE len(errors) > 0"""

VALIDATED_STORE_DOCUMENTS = f"""SELECT _id, list_filter([
  CASE WHEN event_id IS NULL THEN 'missing_event_id' END,
  CASE WHEN customer_id IS NULL THEN 'missing_customer_id' END,
  CASE WHEN text IS NULL THEN 'missing_text' END,
  CASE WHEN ({_event_time('timestamp_utc')}) IS NULL THEN 'bad_timestamp' END,
  CASE WHEN sentiment_label IS NULL OR sentiment_label NOT IN ('positive', 'neutral', 'negative') THEN 'bad_label' END,
  CASE WHEN sentiment_score IS NULL OR sentiment_score IS DISTINCT FROM
       (CASE sentiment_label WHEN 'positive' THEN 1 WHEN 'neutral' THEN 0 WHEN 'negative' THEN -1 END) THEN 'bad_score' END,
  CASE WHEN confidence IS NULL OR isnan(confidence) OR confidence < 0 OR confidence > 1 THEN 'bad_confidence' END,
  CASE WHEN model_version IS NULL THEN 'missing_model_version' END], lambda x: x IS NOT NULL) AS errors
FROM enriched_docs"""

SCORED_REVIEW_TEXTS = f"""WITH {scored_cte('review_rows', 'row_id')}
SELECT _k AS row_id, n_tokens, p_pos, sentiment_label, sentiment_score, confidence, model_version FROM scored"""

SCORED_DOCUMENTS = f"""WITH {scored_cte('documents', 'doc_id')}
SELECT _k AS doc_id, n_tokens, p_pos, sentiment_label, sentiment_score, confidence, model_version FROM scored"""

ANSWERED_PREDICTION_REQUESTS = f"""WITH _req AS (SELECT * FROM review_rows WHERE text IS NOT NULL), {scored_cte('_req', 'row_id')}
SELECT _k AS row_id, sentiment_label, sentiment_score, confidence, model_version FROM scored"""

HASHED_TOKEN_COUNTS = f"""WITH _m AS (SELECT num_buckets FROM model_versions WHERE model_version = 'hash-lr-v1'),
_t AS (SELECT row_id, {_tokens('text')} AS toks FROM review_rows),
_x AS (SELECT row_id, len(toks) AS n_tokens, unnest(toks) AS tok FROM _t)
SELECT row_id, {_bucket('tok', '(SELECT num_buckets FROM _m)')}::INT AS bucket, count(*)::INT AS tf, n_tokens::INT AS n_tokens
FROM _x GROUP BY ALL
UNION ALL SELECT row_id, NULL, 0, 0 FROM _t WHERE len(toks) = 0"""

ENRICHED_MESSAGES = f"""WITH {DECODED_CTE}, {scored_cte('decoded', 'msg_id')}
SELECT d.msg_id, d.event_id, d.customer_id, d.text, d.channel, d.timestamp_utc,
       d.metadata_json::MAP(VARCHAR, VARCHAR) AS metadata,
       s.sentiment_label, s.sentiment_score, s.confidence, s.model_version
FROM decoded d JOIN scored s ON s._k = d.msg_id"""

_VALID_ENRICHED = f"""WITH {VALIDATED_CTE},
_valid AS (SELECT * FROM checked WHERE len(errors) = 0), {scored_cte('_valid', 'msg_id')},
ve AS (SELECT v.*, s.sentiment_label, s.sentiment_score, s.confidence, s.p_pos FROM _valid v JOIN scored s ON s._k = v.msg_id)"""

SENTIMENT_PER_CHANNEL = _VALID_ENRICHED + """
SELECT vchannel AS channel, sentiment_label, count(*) AS events, avg(confidence) AS mean_confidence FROM ve GROUP BY ALL"""

DAILY_SENTIMENT_SHARES = _VALID_ENRICHED + """,
per AS (SELECT (event_time AT TIME ZONE 'UTC')::DATE AS day, sentiment_label, count(*) AS events FROM ve GROUP BY ALL)
SELECT day, sentiment_label, events, events / sum(events) OVER (PARTITION BY day) AS share FROM per"""

_CUSTOMER_SUMMARY = _VALID_ENRICHED + """,
cs AS (SELECT customer_id, count(*) AS reviews,
              count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
              count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
              count(*) FILTER (WHERE sentiment_label = 'negative') AS negative,
              avg(sentiment_score) AS mean_score, min(event_time) AS first_event_time, max(event_time) AS last_event_time
       FROM ve GROUP BY customer_id)"""

CUSTOMER_SENTIMENT_SUMMARIES = _CUSTOMER_SUMMARY + "\nSELECT * FROM cs"

TOP_NEGATIVE_CUSTOMERS = _CUSTOMER_SUMMARY + """
SELECT (row_number() OVER (ORDER BY negative DESC, customer_id))::INT AS rank, customer_id, negative, reviews
FROM cs WHERE negative > 0 ORDER BY negative DESC, customer_id LIMIT 20"""

LATENESS_PER_ARRIVAL_DAY = f"""WITH {VALIDATED_CTE},
l AS (SELECT *, epoch_us(broker_ts) - epoch_us(event_time) AS late_us FROM validated)
SELECT (broker_ts AT TIME ZONE 'UTC')::DATE AS broker_day, count(*) AS messages, count(event_time) AS timed,
       count(*) FILTER (WHERE late_us > 3600000000) AS late_1h, count(*) FILTER (WHERE late_us > 86400000000) AS late_24h,
       count(*) FILTER (WHERE late_us < 0) AS early, max(floor(late_us / 1000000))::BIGINT AS max_lateness_s
FROM l GROUP BY ALL"""

REPEATED_EVENT_IDS = f"""WITH {DECODED_CTE}
SELECT event_id, count(*) AS messages, count(DISTINCT value) AS distinct_values,
       min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id HAVING count(*) >= 2"""

FIRST_DELIVERY_PER_EVENT = f"""WITH {DECODED_CTE}
SELECT event_id, arg_min(struct_pack(msg_id, customer_id, text, channel, timestamp_utc),
                         struct_pack(broker_ts, partition, "offset")) AS f
FROM decoded WHERE event_id IS NOT NULL GROUP BY event_id"""
FIRST_DELIVERY_PER_EVENT = (f"SELECT event_id, f.msg_id, f.customer_id, f.text, f.channel, f.timestamp_utc "
                            f"FROM ({FIRST_DELIVERY_PER_EVENT})")

MESSAGES_PER_SOURCE_AND_CHANNEL = f"""WITH {DECODED_CTE}
SELECT json_extract_string(metadata_json, '$.source') AS source, channel, count(*) AS messages,
       count(*) FILTER (WHERE len(list_filter(json_keys(metadata_json), lambda k: k <> 'source')) > 0) AS with_extra
FROM decoded GROUP BY ALL"""

UNSTORED_EVENTS = f"""WITH {DECODED_CTE}
SELECT event_id, count(*) AS messages, min(broker_ts) AS first_broker_ts, max(broker_ts) AS last_broker_ts
FROM decoded WHERE event_id IS NOT NULL
  AND event_id NOT IN (SELECT event_id FROM enriched_docs WHERE event_id IS NOT NULL)
GROUP BY event_id"""

ERROR_SHARE_PER_STORAGE_HOUR = """SELECT date_trunc('hour', stored_at) AS hour, count(*) AS docs,
       count(*) FILTER (WHERE model_version = 'error') AS error_docs,
       count(*) FILTER (WHERE model_version = 'error') / count(*) AS error_share
FROM enriched_docs GROUP BY ALL"""

LATEST_STORED_SENTIMENT_PER_CUSTOMER = """SELECT customer_id, f._id, f.event_id, f.sentiment_label, f.confidence, f.stored_at FROM (
  SELECT customer_id, arg_max(struct_pack(_id, event_id, sentiment_label, confidence, stored_at), struct_pack(stored_at, _id)) AS f
  FROM enriched_docs WHERE customer_id IS NOT NULL GROUP BY customer_id)"""

STORE_COPY_GROUPS = """SELECT f._id, f.event_id, f.sentiment_label, f.model_version, f.stored_at, copies FROM (
  SELECT arg_min(struct_pack(_id, event_id, sentiment_label, model_version, stored_at), struct_pack(stored_at, _id)) AS f,
         count(*) AS copies
  FROM enriched_docs
  GROUP BY event_id, customer_id, text, channel, timestamp_utc, map_entries(metadata), sentiment_label, sentiment_score,
           confidence, model_version)"""

RESCORED_STORE = f"""WITH {scored_cte('enriched_docs', '_id')}
SELECT d._id, d.event_id, s.sentiment_label, s.sentiment_score, s.confidence, s.model_version
FROM enriched_docs d JOIN scored s ON s._k = d._id"""

THRESHOLD_SWEEP_COUNTS = f"""WITH {DECODED_CTE}, {scored_cte('decoded', 'msg_id')},
pairs(pos_threshold, neg_threshold) AS (VALUES (0.50::DOUBLE, 0.50::DOUBLE), (0.55, 0.45), (0.60, 0.40), (0.65, 0.35),
  (0.70, 0.30), (0.75, 0.25), (0.80, 0.20), (0.85, 0.15), (0.90, 0.10))
SELECT pos_threshold, neg_threshold,
       count(*) FILTER (WHERE p_pos >= pos_threshold) AS positive,
       count(*) FILTER (WHERE p_pos < pos_threshold AND p_pos > neg_threshold) AS neutral,
       count(*) FILTER (WHERE p_pos < pos_threshold AND p_pos <= neg_threshold) AS negative
FROM scored CROSS JOIN pairs GROUP BY ALL"""

MODEL_AGREEMENT = f"""WITH _c AS ({CLEANED_REVIEWS}), {scored_cte('_c', 'row_id', 'hash-lr-v1', 'a')}, {scored_cte('_c', 'row_id', 'hash-lr-v2', 'b')}
SELECT a.sentiment_label AS label_a, b.sentiment_label AS label_b, count(*) AS reviews
FROM a JOIN b ON a._k = b._k GROUP BY ALL"""

CORPUS_CONFUSION = f"""WITH {PARSED_CORPUS_CTE}, {scored_cte('parsed', 'line_id')}
SELECT p.label, s.sentiment_label, count(*) AS rows, avg(s.p_pos) AS mean_p_pos
FROM parsed p JOIN scored s ON s._k = p.line_id GROUP BY ALL"""

UPSERTED_STORE = f"""WITH {DECODED_CTE},
_first AS ({FIRST_DELIVERY_PER_EVENT.replace('FROM (WITH', 'FROM (WITH', 1)}),
{scored_cte('_first', 'msg_id')}
SELECT f.event_id, f.customer_id, f.text, f.channel, f.timestamp_utc, s.sentiment_label, s.sentiment_score,
       s.confidence, s.model_version, 'batch' AS origin
FROM _first f JOIN scored s ON s._k = f.msg_id
UNION ALL
SELECT event_id, customer_id, text, channel, timestamp_utc, sentiment_label, sentiment_score, confidence, model_version, 'store'
FROM enriched_docs d WHERE d.event_id IS NULL OR d.event_id NOT IN (SELECT event_id FROM _first)"""

SENTIMENT_COUNTS_PER_EVENT_HOUR = _VALID_ENRICHED + """
SELECT date_trunc('hour', event_time AT TIME ZONE 'UTC') AS hour, sentiment_label, count(*) AS events FROM ve GROUP BY ALL"""

CUSTOMER_SENTIMENT_TOTALS = f"""WITH {DECODED_CTE}, {scored_cte('decoded', 'msg_id')}
SELECT d.customer_id, count(*) FILTER (WHERE sentiment_label = 'positive') AS positive,
       count(*) FILTER (WHERE sentiment_label = 'neutral') AS neutral,
       count(*) FILTER (WHERE sentiment_label = 'negative') AS negative, count(*) AS total
FROM decoded d JOIN scored s ON s._k = d.msg_id WHERE d.customer_id IS NOT NULL GROUP BY ALL"""

ENRICHED_EVENTS_WITHOUT_KEY = f"""SELECT event_id, customer_id, text, channel, timestamp_utc, metadata,
  sentiment_label, sentiment_score, confidence, model_version FROM ({ENRICHED_MESSAGES})"""

CHANNEL_QUALITY = f"""WITH {VALIDATED_CTE},
ve AS (SELECT * FROM checked WHERE len(errors) = 0)
SELECT vchannel AS channel, count(*) AS events,
       CASE WHEN vchannel IN ('app', 'web', 'email', 'callcenter', 'social') THEN 'documented'
            WHEN lower({_strip('vchannel')}) IN ('app', 'web', 'email', 'callcenter', 'social') THEN 'case_or_padding'
            ELSE 'unknown' END AS kind
FROM ve GROUP BY ALL"""

RESCORE_IMPACT = f"""WITH {scored_cte('enriched_docs', '_id')}
SELECT d.model_version AS stored_version, d.sentiment_label AS stored_label, s.sentiment_label AS new_label,
       count(*) AS documents
FROM enriched_docs d JOIN scored s ON s._k = d._id GROUP BY ALL"""

RECONCILIATION_PER_ARRIVAL_DAY = f"""WITH {DECODED_CTE},
per AS (SELECT (broker_ts AT TIME ZONE 'UTC')::DATE AS broker_day, event_id, count(*) AS n
        FROM decoded WHERE event_id IS NOT NULL GROUP BY ALL),
st AS (SELECT DISTINCT event_id FROM enriched_docs WHERE event_id IS NOT NULL)
SELECT broker_day, sum(n)::BIGINT AS messages, count(*) AS events,
       count(*) FILTER (WHERE st.event_id IS NOT NULL) AS stored_events,
       count(*) FILTER (WHERE st.event_id IS NULL) AS unstored_events
FROM per LEFT JOIN st USING (event_id) GROUP BY broker_day"""

CORPUS_TOKEN_POLARITY = f"""WITH {PARSED_CORPUS_CTE},
tok AS (SELECT label, unnest({_tokens('text')}) AS token FROM parsed),
c AS (SELECT token, count(*) FILTER (WHERE label = 'positive') AS c_pos, count(*) FILTER (WHERE label = 'negative') AS c_neg
      FROM tok GROUP BY token),
t AS (SELECT sum(c_pos) AS p, sum(c_neg) AS n, count(*) AS v FROM c),
s AS (SELECT c.*, ln((c_pos + 1) / (p + v)) - ln((c_neg + 1) / (n + v)) AS log_odds FROM c, t),
r AS (SELECT 'positive' AS label, row_number() OVER (ORDER BY log_odds DESC, token) AS rank, * FROM s
      UNION ALL
      SELECT 'negative', row_number() OVER (ORDER BY log_odds ASC, token), * FROM s)
SELECT label, rank::INT AS rank, token, c_pos, c_neg, log_odds FROM r WHERE rank <= 25"""
