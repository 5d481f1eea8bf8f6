"""The catalogue of legal documents, built from stored responses of a paginated search service."""
