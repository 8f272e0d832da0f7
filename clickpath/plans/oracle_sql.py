"""DuckDB statements that state what the jobs return, used as independent checks.

Each statement runs over views named like the raw tables (app_events,
user_purchases, purchase_feed, csv_lines, orders). The shared steps (clean
events, sessions, attribution) are written the plain way: one window per
user over the whole timeline, no bucketing, so they check the distributed
plans rather than repeat them.
"""

from __future__ import annotations

from clickpath.functions.attributes import DICT_PATTERN, PAIR_PATTERN, QUOTED_PATTERN
from clickpath.schemas import CHANNELS


def _sql_str(s: str) -> str:
    return "'" + s.replace("'", "''") + "'"


def _unq(x: str) -> str:
    return (f"CASE WHEN regexp_matches({x}, {_sql_str(QUOTED_PATTERN)}) "
            f"THEN substr({x}, 2, length({x}) - 2) ELSE {x} END")


def _value(key: str) -> str:
    pos = f"coalesce(list_position(keys, {_sql_str(key)}), 0)"
    return f"CASE WHEN parsed AND {pos} > 0 THEN {_unq(f'vals[{pos}]')} END"


def _channel_case(x: str) -> str:
    whens = " ".join(f"WHEN {_sql_str(c.lower())} THEN {_sql_str(c)}" for c in CHANNELS)
    return f"CASE lower(trim({x})) {whens} END"


RANK_CASE = ("CASE event_type WHEN 'app_open' THEN 1 WHEN 'search_product' THEN 2 "
             "WHEN 'view_product_details' THEN 3 WHEN 'purchase' THEN 4 WHEN 'app_close' THEN 5 END")

# Decoded attributes of every distinct raw event.
DECODED = f"""
raw_once AS (SELECT DISTINCT ON (event_id) * FROM app_events),
pairs AS (
  SELECT *, regexp_matches(attributes, {_sql_str(DICT_PATTERN)}) AS parsed,
         list_transform(regexp_extract_all(attributes, {_sql_str(PAIR_PATTERN)}, 1),
                        lambda k: {_unq('k')}) AS keys,
         regexp_extract_all(attributes, {_sql_str(PAIR_PATTERN)}, 2) AS vals
  FROM raw_once),
decoded AS (
  SELECT *,
    CASE WHEN regexp_full_match(cv, '[0-9]+') THEN try_cast(cv AS INTEGER) END AS a_campaign,
    {_channel_case('chv')} AS a_channel,
    nullif(lower(trim(pv)), '') AS a_purchase
  FROM (SELECT *, {_value('campaign_id')} AS cv, {_value('channel_id')} AS chv,
               {_value('purchase_id')} AS pv FROM pairs)),
classified AS (
  SELECT *, lower(trim(event_type)) AS etype,
    CASE WHEN user_id IS NULL THEN 'null_user'
         WHEN event_time IS NULL THEN 'null_time'
         WHEN event_time < TIMESTAMP '2020-09-22 00:00:00' OR event_time >= TIMESTAMP '2021-01-02 00:00:00'
           THEN 'time_out_of_range'
         WHEN lower(trim(event_type)) NOT IN ('app_open','search_product','view_product_details','purchase','app_close')
           THEN 'unknown_type'
         WHEN attributes IS NOT NULL AND NOT coalesce(parsed, false) THEN 'bad_attributes'
    END AS reason
  FROM decoded)"""

CLEAN = DECODED + """,
clean AS (
  SELECT event_id, user_id, etype AS event_type, event_time,
         CASE WHEN etype = 'app_open' THEN a_campaign END AS campaign_id,
         CASE WHEN etype = 'app_open' THEN a_channel END AS channel_id,
         CASE WHEN etype = 'purchase' THEN a_purchase END AS purchase_id,
         batch, received_at
  FROM classified WHERE reason IS NULL)"""

SESSIONS = CLEAN + f""",
ranked AS (SELECT *, {RANK_CASE} AS rank FROM clean),
sev0 AS (
  SELECT *, last_value(CASE WHEN event_type = 'app_open' THEN event_id END IGNORE NULLS) OVER (
           PARTITION BY user_id ORDER BY event_time, rank, event_id
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS session_id
  FROM ranked),
sev AS (
  SELECT e.*, o.event_time AS start_time, o.campaign_id AS s_campaign, o.channel_id AS s_channel
  FROM sev0 e JOIN clean o ON o.event_id = e.session_id),
sessions AS (
  SELECT session_id, user_id, start_time, max(event_time) AS end_time, s_campaign AS campaign_id,
         s_channel AS channel_id, count(*) AS events,
         count(*) FILTER (WHERE event_type = 'purchase') AS purchase_events,
         min(event_time) FILTER (WHERE event_type = 'search_product') AS search_t,
         min(event_time) FILTER (WHERE event_type = 'view_product_details') AS view_t,
         min(event_time) FILTER (WHERE event_type = 'purchase') AS purchase_t,
         min(event_time) FILTER (WHERE event_type = 'app_close') AS close_t,
         min(event_time) FILTER (WHERE event_type = 'app_open') AS open_t
  FROM sev GROUP BY session_id, user_id, start_time, s_campaign, s_channel),
purchases_once AS (SELECT DISTINCT ON (purchase_id) * FROM user_purchases),
links AS (
  SELECT purchase_id, session_id, user_id, start_time, s_campaign AS campaign_id, s_channel AS channel_id
  FROM (SELECT *, row_number() OVER (PARTITION BY purchase_id ORDER BY start_time, session_id) AS rn
        FROM sev WHERE event_type = 'purchase' AND purchase_id IS NOT NULL) WHERE rn = 1),
attributed AS (
  SELECT p.purchase_id, p.purchase_time, p.billing_cost, p.is_confirmed, l.session_id,
         l.campaign_id, l.channel_id, l.user_id, l.start_time
  FROM purchases_once p JOIN links l ON l.purchase_id = p.purchase_id)"""


def with_clean(final: str) -> str:
    return "WITH " + CLEAN.strip() + "\n" + final


def with_decoded(final: str) -> str:
    return "WITH " + DECODED.strip() + "\n" + final


def with_sessions(final: str) -> str:
    return "WITH " + SESSIONS.strip() + "\n" + final
