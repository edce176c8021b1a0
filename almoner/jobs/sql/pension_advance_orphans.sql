SELECT a.id, a.numero_individu, a.montant_prestation, a.date_prestation,
    (a.date_prestation + INTERVAL 6 MONTH)::DATE AS window_end, later.date_prestation AS next_payment_date
FROM payments AS a
ASOF LEFT JOIN payments AS later
    ON later.numero_individu = a.numero_individu AND a.date_prestation < later.date_prestation
WHERE a.type_prestation = 'AVANCE_RENTE' AND a.numero_individu IS NOT NULL
    AND window_end <= DATE '2026-10-01' AND (next_payment_date <= window_end) IS NOT TRUE
