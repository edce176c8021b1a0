SELECT nb_bronze, nb_gold, lignes_perdues, lignes_perdues / nullif(nb_bronze, 0) AS loss_ratio,
    if(is_excessive, 'error', 'pass') AS status
FROM reconciliation
