"""Advisory models trained on audits, labels and aliases. They never modify published facts."""
