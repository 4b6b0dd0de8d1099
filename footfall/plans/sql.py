"""DuckDB SQL fragments shared by the queries' `_SQL` constants."""


def split_id_list(column: str) -> str:
    return f"list_filter(string_split({column}, ','), lambda piece: piece <> '')"


def parse_date_strict(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d')"
    is_valid = f"strftime({parsed}, '%Y-%m-%d') = {column} AND year({parsed}) > 0"
    return f"CASE WHEN {is_valid} THEN {parsed}::DATE END"


def parse_timestamp_strict(column: str) -> str:
    parsed = f"try_strptime({column}, '%Y-%m-%d %H:%M:%S')"
    is_valid = (
        f"strftime({parsed}, '%Y-%m-%d %H:%M:%S') = {column} AND year({parsed}) > 0"
    )
    return f"CASE WHEN {is_valid} THEN {parsed} END"


def category_counts(actions_table: str, group_keys: str = "") -> str:
    """Build a query that counts clicks, orders and payments per category.

    `group_keys` lists additional grouping columns, each followed by a comma.
    """
    return f"""
        SELECT {group_keys} category_id,
            count(*) FILTER (kind = 'click') AS click_count,
            count(*) FILTER (kind = 'order') AS order_count,
            count(*) FILTER (kind = 'pay') AS pay_count
        FROM (
            SELECT {group_keys} {ACTION_KIND_EXPR} AS kind, unnest(CASE kind
                WHEN 'click' THEN [click_category_id::VARCHAR]
                WHEN 'order' THEN {split_id_list("order_category_ids")}
                WHEN 'pay' THEN {split_id_list("pay_category_ids")} END) AS category_id
            FROM {actions_table})
        GROUP BY ALL"""


def top_categories(actions_table: str, group_keys: str = "") -> str:
    return f"""
        SELECT {group_keys} category_id,
            row_number() OVER (PARTITION BY {group_keys} true ORDER BY
                click_count DESC, order_count DESC, pay_count DESC, category_id)::INT
                AS category_rank,
            click_count, order_count, pay_count
        FROM ({category_counts(actions_table, group_keys)})
        QUALIFY category_rank <= 10"""


def city_shares(clicks_table: str, group_keys: str) -> str:
    """Build a query for each city's click count, click share and rank within its group."""
    return f"""
        SELECT *, row_number() OVER (PARTITION BY {group_keys} ORDER BY share DESC, city_name) AS place
        FROM (
            SELECT {group_keys}, city_name, count(*) AS clicks,
                floor(count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY {group_keys}) * 1000 + 0.5) / 10
                    AS share
            FROM {clicks_table} GROUP BY {group_keys}, city_name)"""


def city_remarks(clicks_table: str, group_keys: str) -> str:
    return f"""
        SELECT {group_keys}, sum(clicks)::BIGINT AS click_count,
            string_agg(city_name || printf(':%.1f%%', share), ',' ORDER BY place)
                FILTER (place <= 2)
            || CASE WHEN count(*) > 2
                THEN printf(',其他:%.1f%%', (1000 - sum(round(share * 10)) FILTER (place <= 2)) / 10)
                ELSE '' END AS city_remark
        FROM ({city_shares(clicks_table, group_keys)}) GROUP BY {group_keys}"""


ACTION_KIND_EXPR = """CASE
    WHEN click_category_id <> -1 THEN 'click'
    WHEN order_category_ids <> '' THEN 'order'
    WHEN pay_category_ids <> '' THEN 'pay'
    WHEN search_keyword <> '' THEN 'search'
    ELSE 'other' END"""

COHORT_CTE = """cohort AS (
    SELECT a.*, u.professional, u.gender
    FROM user_visit_action a JOIN user_info u USING (user_id)
    WHERE action_date BETWEEN '2018-11-01' AND '2019-12-28' AND age BETWEEN 20 AND 50)"""

# Quote each condition document's keys so it parses as JSON, then join it to the actions and users
# within its date and age ranges.
DOCUMENT_COHORTS_CTE = r"""quoted AS (
    SELECT condition_id,
        regexp_replace(params_json, '([{,]\s*)([A-Za-z]+)\s*:', '\1"\2":', 'g') AS body
    FROM report_conditions),
documents AS (
    SELECT condition_id, CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        coalesce(json_type(doc) = 'OBJECT'
            AND regexp_full_match(coalesce(doc ->> 'startAge', ''), '[0-9]{0,3}')
            AND regexp_full_match(coalesce(doc ->> 'endAge', ''), '[0-9]{0,3}'), false) AS is_valid,
        nullif(doc ->> 'startDate', '') AS start_date, nullif(doc ->> 'endDate', '') AS end_date,
        try_cast(doc ->> 'startAge' AS INT) AS start_age,
        try_cast(doc ->> 'endAge' AS INT) AS end_age
    FROM quoted),
cohorts AS (
    SELECT * FROM user_visit_action JOIN user_info USING (user_id)
    JOIN documents ON is_valid
        AND (start_date IS NULL OR action_date >= start_date)
        AND (end_date IS NULL OR action_date <= end_date)
        AND (start_age IS NULL OR age >= start_age)
        AND (end_age IS NULL OR age <= end_age))"""

SESSION_ACTIONS_CTE = f"""timed AS (
    SELECT *, {parse_timestamp_strict("action_time")} AS moment, {ACTION_KIND_EXPR} AS kind
    FROM user_visit_action WHERE session_id <> '' AND moment IS NOT NULL)"""

CITY_CLICKS_CTE = """located AS (
    SELECT *, click_product_id AS product_id
    FROM user_visit_action JOIN city_info USING (city_id) WHERE click_product_id > 0)"""

MESSAGES_CTE = """messages AS (
    SELECT message_id, make_timestamp(epoch_us(arrived_at)) AS arrived_at, raw_line,
        make_timestamp(epoch_us(ads_log.arrived_at) // 5000000 * 5000000) AS batch_start,
        string_split(rtrim(raw_line, ' '), ' ') AS fields,
        CASE WHEN coalesce(rtrim(raw_line, ' '), '') = '' THEN 'empty'
            WHEN len(fields) < 5 THEN 'short'
            WHEN NOT regexp_full_match(fields[1], '[0-9]{1,13}') THEN 'bad_time' END AS reason
    FROM ads_log)"""

CLICKS_CTE = f"""{MESSAGES_CTE},
clicks AS (
    SELECT message_id, arrived_at, batch_start,
        make_timestamp(try_cast(fields[1] AS BIGINT) * 1000) AS event_time,
        event_time::DATE AS click_day,
        fields[2] AS area, fields[3] AS city, fields[4] AS user_id, fields[5] AS ad_id
    FROM messages WHERE reason IS NULL)"""

# A user is blacklisted in the first batch in which they reach 100 clicks on one ad in one day.
ADMITTED_CTE = f"""{CLICKS_CTE},
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY click_day, user_id, ad_id ORDER BY batch_start) AS nth
    FROM clicks ANTI JOIN initial_blacklist USING (user_id)),
bans AS (SELECT user_id, min(batch_start) AS ban_batch FROM numbered WHERE nth = 100 GROUP BY ALL),
blacklist AS (SELECT * FROM bans UNION ALL SELECT user_id, NULL FROM initial_blacklist),
admitted AS (
    SELECT * FROM numbered LEFT JOIN bans USING (user_id)
    WHERE ban_batch IS NULL OR batch_start <= ban_batch)"""

RANKED_ADS_CTE = f"""{ADMITTED_CTE},
ranked_ads AS (
    SELECT click_day, area, ad_id, count(*) AS click_count, count(DISTINCT city) AS city_count,
        row_number() OVER (PARTITION BY click_day, area ORDER BY count(*) DESC, ad_id)::INT
            AS ad_rank
    FROM admitted GROUP BY click_day, area, ad_id)"""

LEADERBOARDS_CTE = f"""{RANKED_ADS_CTE},
boards AS (
    SELECT click_day, area,
        '[' || string_agg(json_object(ad_id, click_count), ',' ORDER BY ad_rank) || ']' AS top_ads
    FROM ranked_ads WHERE ad_rank <= 3 GROUP BY ALL)"""
