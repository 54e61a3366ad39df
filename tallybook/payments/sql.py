"""DuckDB reference queries for the payment jobs. The tests compare each job's output against them."""

# cards: card deposits (including duplicates) with their transaction, network and fees; attempts: cards, deduplicated.
CARDS_CTE = """
tariffs (processor, fixed, rate) AS (VALUES ('Alder', 0.01, 0.0001), ('Teak', 0.06, 0.0015), ('Willow', 0.05, 0.001)),
charges AS (
    SELECT *, deposit_ts::DATE AS deposit_date,
        CASE WHEN merchant_account_id IN ('book_tf', 'skill_tf') THEN 'Teak'
             WHEN merchant_account_id = 'book_bank' THEN 'Cedar'
             WHEN merchant_account_id = 'book_east' OR merchant_account_id ILIKE '%wp%' THEN 'Willow'
             ELSE 'Alder' END AS processor,
        CASE WHEN card_type ILIKE '%expr%' THEN 'american express' WHEN card_type ILIKE '%master%' THEN 'mastercard'
             WHEN card_type ILIKE '%discov%' THEN 'discover' WHEN card_type ILIKE '%visa%' THEN 'visa'
             ELSE card_type END AS network,
        coalesce(transaction_status IN ('processor_declined', 'gateway_rejected'), false) AS is_declined
    FROM deposits JOIN gateway_transactions ON processor_transaction_id = transaction_id
    WHERE payment_method = 'card_gateway' AND instrument_type IN ('credit_card', 'apple_pay_card')
),
cards AS (
    SELECT charges.*, fixed, if(transaction_status = 'settled', rate * deposit_amount, NULL) AS variable,
        state_code AS kyc_state
    FROM charges LEFT JOIN tariffs USING (processor) LEFT JOIN verified_users USING (user_id)
),
attempts AS (SELECT DISTINCT * FROM cards)"""

FEES = "fixed::DOUBLE AS fee_fixed, variable::DOUBLE AS fee_variable, (fixed + variable)::DOUBLE AS fees_total"

CARD_DECLINES_TABLE = f"""
WITH {CARDS_CTE}
SELECT deposit_id, user_id, product, product_id, deposit_ts, deposit_date, complete_ts, payment_method, deposit_amount,
    payment_status, processor, amount_authorized, amount_submitted, currency, instrument_type, network, card_type,
    issuing_bank, transaction_status, response_code, response_text, response_type, issuing_country, network_token,
    healthcare, card_bin, debit, rejection_reason, requested_amount, {FEES}, kyc_state
FROM cards WHERE deposit_ts >= '2023-01-01'
"""

CARD_DECLINES_BOTH_CUTOFFS = f"""
WITH {CARDS_CTE}
SELECT cutoff, date_trunc('month', deposit_ts)::DATE AS deposit_month, processor, count(*) AS row_count,
    sum(deposit_amount)::DOUBLE AS deposit_amount, sum(fixed)::DOUBLE AS fee_fixed,
    sum(variable)::DOUBLE AS fee_variable,
    sum(fixed + variable)::DOUBLE AS fees_total
FROM (SELECT *, unnest([DATE '2022-07-01', DATE '2023-01-01']) AS cutoff FROM cards)
WHERE deposit_ts >= cutoff GROUP BY ALL
"""

DECLINE_RATES_BY_ISSUER = f"""
WITH {CARDS_CTE},
counted AS (
    SELECT *, count(*) OVER (PARTITION BY issuing_bank, network, is_declined, response_code) AS alike
    FROM attempts WHERE deposit_ts >= '2023-01-01'
)
SELECT issuing_bank, network, count(*) AS attempts, count(*) FILTER (is_declined) AS declines,
    avg(is_declined::INT) AS decline_rate,
    coalesce(sum(deposit_amount) FILTER (is_declined), 0)::DOUBLE AS declined_amount,
    first(response_code ORDER BY alike DESC, response_code) FILTER (is_declined AND response_code IS NOT NULL)
        AS top_response_code
FROM counted GROUP BY ALL
"""

DECLINE_RETRY_RECOVERY = f"""
WITH {CARDS_CTE}
SELECT a.deposit_id, a.response_code, d.deposit_id AS recovery_deposit_id, d.payment_method AS recovery_method,
    d.deposit_amount AS recovery_amount, date_sub('second', a.deposit_ts, d.deposit_ts) AS seconds_to_recovery
FROM attempts a
LEFT JOIN (FROM deposits WHERE payment_status = 'completed') d
    ON d.user_id = a.user_id AND d.deposit_ts > a.deposit_ts AND d.deposit_ts <= a.deposit_ts + INTERVAL 60 MINUTE
WHERE a.is_declined
QUALIFY row_number() OVER (PARTITION BY a.deposit_id ORDER BY d.deposit_ts, d.deposit_id) = 1
"""

BETTING_AFTER_DEPOSIT = f"""
WITH {CARDS_CTE}
SELECT date_trunc('month', deposit_ts)::DATE AS deposit_month, is_declined, count(DISTINCT deposit_id) AS attempts,
    count(DISTINCT deposit_id) FILTER (bet_id IS NOT NULL) AS followed_by_bet,
    coalesce(sum(gross_stake), 0)::DOUBLE AS following_handle
FROM attempts a
LEFT JOIN legs_online l ON l.user_id = a.user_id AND placed_ts >= deposit_ts AND placed_ts < deposit_ts
    + INTERVAL 24 HOUR
WHERE a.user_id IS NOT NULL GROUP BY ALL
"""

DEPOSIT_GATEWAY_RECONCILE = """
SELECT deposit_id, transaction_id,
    CASE WHEN deposit_id IS NULL THEN 'no_deposit'
         WHEN transaction_id IS NULL THEN 'no_transaction'
         WHEN count(*) OVER (PARTITION BY transaction_id) > 1 THEN 'shared_transaction'
         WHEN deposit_amount IS DISTINCT FROM requested_amount THEN 'amount_differs'
         WHEN coalesce(payment_status = 'completed', false)
             <> coalesce(transaction_status IN ('settled', 'settling'), false)
            THEN 'status_differs' END AS issue,
    deposit_amount, requested_amount
FROM (SELECT DISTINCT * FROM deposits WHERE payment_method = 'card_gateway')
FULL JOIN gateway_transactions ON processor_transaction_id = transaction_id
QUALIFY issue IS NOT NULL
"""
