"""The result model: category and label vocabularies, features, the classifier and its persistence."""
