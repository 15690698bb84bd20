-- The categories that are not stocked by the piece.
VALUES ('Machine drinks'), ('Ready meals'), ('Draught beer'), ('Packaging'), ('Disposables')
