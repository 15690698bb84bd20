-- Sales lines of goods that are stocked by the piece.
SELECT * FROM sales_line_mart WHERE category NOT IN (FROM non_piece_categories) AND supplier <> 'Orvella Tap'
