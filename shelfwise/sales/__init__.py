"""The sales marts and the reports that summarise them."""
