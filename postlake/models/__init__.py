"""Models trained on earlier posts and evaluated on later ones."""
