WITH latest AS {{agent_loc}}, quartiles AS (
    SELECT quantile_disc(metered_amount, 0.25) AS q1, quantile_disc(metered_amount, 0.75) AS q3
    FROM latest
    WHERE metered_amount > 0
)
SELECT * EXCLUDE (date_key), if(metered_amount < 0, 'negative', 'too_large') AS fault,
       (SELECT q3 * pow(greatest(q3 / q1, 2), 3) FROM quartiles) AS max_plausible
FROM latest
WHERE metered_amount < 0 OR metered_amount > max_plausible
