"""Members of parliament: member lists, profile URLs, office email addresses and change history."""
