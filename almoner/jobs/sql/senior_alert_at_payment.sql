SELECT p.id, numero_individu, date_prestation,
    year(age(date_prestation, date_naissance))::INT AS age_at_payment, age_calcule AS age_today,
    age_at_payment >= 65 AS senior_at_payment, age_today >= 65 AS senior_today
FROM payments AS p JOIN persons USING (numero_individu)
WHERE type_prestation = 'FORFAIT_ENTRETIEN' AND date_prestation IS NOT NULL AND (senior_at_payment OR senior_today)
