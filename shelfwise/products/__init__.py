"""Product-level reports: ABC and XYZ classification, rankings, product cards and identity resolution."""
