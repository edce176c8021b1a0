SELECT *, nb_loyers_du_mois > 1 AS is_doublon_loyer FROM household_months
