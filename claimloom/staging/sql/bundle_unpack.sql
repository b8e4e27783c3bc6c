-- uses: typed_claim_documents
SELECT unstaged.wrapper, unstaged.entry_no, * EXCLUDE (unstaged)
FROM typed_claim_documents
WHERE unstaged.wrapper IS NOT NULL AND claim_id IS NOT NULL AND member_id IS NOT NULL
