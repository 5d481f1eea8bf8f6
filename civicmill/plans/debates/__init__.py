"""Build and analyse the corpus of plenary speeches, sourced from one XML file per agenda item."""
