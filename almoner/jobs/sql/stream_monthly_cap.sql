SELECT * FROM payee_months WHERE total_mensuel > 5000
