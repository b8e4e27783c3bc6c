-- Every raw claim row typed, rejects included.
-- uses: typed_claim_documents
SELECT * FROM typed_claim_documents WHERE unstaged.wrapper IS NULL
