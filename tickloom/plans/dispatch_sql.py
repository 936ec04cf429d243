"""DuckDB reference queries for the dispatch jobs."""

_HISTORY_CTE = """
    history AS (
        SELECT dispatch_id, date_trunc('second', max(attempted_at)) AS logged_at,
            arg_min(signal_name, attempt_no) AS signal_name, arg_min(subject, attempt_no) AS subject,
            arg_min(message, attempt_no) AS message,
            coalesce(list(email ORDER BY attempt_no) FILTER (error_text IS NULL), []) AS sent_to,
            coalesce(list(struct_pack(email, error_text) ORDER BY attempt_no)
                FILTER (error_text IS NOT NULL), []) AS errors,
            count(*) FILTER (error_text IS NULL) AS sent_count
        FROM (SELECT DISTINCT * FROM deliveries) GROUP BY dispatch_id HAVING count(email) = count(*))"""

# Covers every outbox column except the body, whose layout is a presentation detail.
OUTBOX_ENVELOPES = r"""
    WITH picks AS (
        SELECT request_id, signal_id, subject, unnest(member_ids) AS member_id,
            generate_subscripts(member_ids, 1) AS place
        FROM dispatch_requests WHERE regexp_matches(subject, '\S') AND regexp_matches(message, '\S')),
    firsts AS (SELECT DISTINCT ON (request_id, member_id) * FROM picks ORDER BY place)
    SELECT request_id, member_id,
        (row_number() OVER (PARTITION BY request_id ORDER BY place))::INT AS pick_no,
        email AS recipient, subject, coalesce(signals.name, 'Custom Alert') AS signal_name,
        'Hi ' || members.name.replace('&', '&amp;').replace('<', '&lt;').replace('>', '&gt;') || ','
            AS greeting
    FROM firsts JOIN members USING (member_id) LEFT JOIN signals USING (signal_id)"""

DISPATCH_HISTORY_LOG = f"WITH {_HISTORY_CTE} FROM history"

DISPATCH_TOTALS = f"""
    WITH {_HISTORY_CTE}
    SELECT if(signal_name IS NULL, 'all', 'signal') AS scope, coalesce(signal_name, '') AS signal_name,
        count(*) AS dispatches, coalesce(sum(sent_count), 0)::BIGINT AS sent,
        coalesce(sum(len(errors)), 0)::BIGINT AS failed
    FROM history GROUP BY ROLLUP (signal_name)"""

RECENT_DISPATCHES = f"""
    WITH {_HISTORY_CTE}
    SELECT (row_number() OVER (ORDER BY logged_at DESC, dispatch_id DESC))::INT AS place, dispatch_id,
        logged_at, strftime(logged_at AT TIME ZONE 'UTC', '%b %-d, %H:%M') AS date_label, signal_name,
        subject, sent_count AS sent, len(errors) AS failed
    FROM history QUALIFY place <= 200"""

MEMBER_DELIVERY_HEALTH = """
    WITH attempts AS (
        SELECT lower(email) AS address, error_text, row_number() OVER backwards AS recency,
            count(*) FILTER (error_text IS NULL) OVER backwards AS successes_since
        FROM (SELECT DISTINCT * FROM deliveries)
        WINDOW backwards AS (
            PARTITION BY lower(email) ORDER BY attempted_at DESC, dispatch_id DESC, attempt_no DESC))
    SELECT member_id, count(address) - count(error_text) AS sent, count(error_text) AS failed,
        count(*) FILTER (successes_since = 0) AS failure_streak, arg_min(error_text, recency) AS last_error
    FROM members LEFT JOIN attempts ON address = lower(email) GROUP BY member_id"""
