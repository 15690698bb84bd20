-- One category and supplier per barcode of the matrix.
SELECT barcode, min(category) AS category, min(supplier) AS supplier FROM assortment_matrix GROUP BY barcode
