SELECT regle, n_failures AS nb_anomalies FROM rule_failures WHERE regle NOT IN ('RG_13', 'RG_23', 'RG_24')
