-- The names of the example slices.
SELECT unnest([
    'all', 'one_store', 'three_stores', 'month_store', 'category_supplier',
    'stores_categories_month', 'search', 'class_store', 'wholesale'
]) AS slice
