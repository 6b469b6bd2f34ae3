-- VIP members' id, nickname and grade.
SELECT member_id, nickname, grade FROM members WHERE grade = 'vip'
