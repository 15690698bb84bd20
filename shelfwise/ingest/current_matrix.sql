-- The matrix after a sync.
SELECT * EXCLUDE (accepted) FROM matrix_sync WHERE accepted
UNION ALL BY NAME
SELECT * FROM assortment_matrix WHERE NOT EXISTS (FROM matrix_sync WHERE accepted)
