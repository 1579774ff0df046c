-- Each state of each lead, from the export that first showed it to the one that showed the next.
SELECT
    lead_id, visitor_id, created_at, amount, closing_reason, status_id, exported_at AS valid_from,
    LEAD(exported_at) OVER (PARTITION BY lead_id ORDER BY exported_at) AS valid_to
FROM (
    SELECT *, LAG(state) OVER (PARTITION BY lead_id ORDER BY exported_at) AS before
    FROM (
        SELECT *, {'v': visitor_id, 'c': created_at, 'a': amount, 'r': closing_reason, 's': status_id} AS state
        FROM lead_exports
        WHERE lead_id IS NOT NULL AND exported_at IS NOT NULL
        QUALIFY ROW_NUMBER() OVER (
            PARTITION BY lead_id, exported_at
            ORDER BY amount DESC NULLS LAST, status_id DESC NULLS LAST, closing_reason DESC NULLS LAST,
                     created_at DESC NULLS LAST, visitor_id DESC NULLS LAST
        ) = 1
    )
)
WHERE before IS DISTINCT FROM state
