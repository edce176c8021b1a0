SELECT id, numero_individu, type_prestation, date_prestation, is_conforme_couverture, is_alerte_senior,
    is_alerte_lamal_age, is_verse_apres_deces, is_migrant_sans_permis
FROM judged
WHERE true IN (
    NOT is_conforme_couverture, is_alerte_senior, is_alerte_lamal_age, is_verse_apres_deces, is_migrant_sans_permis
)
